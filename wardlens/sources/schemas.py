"""Declared schemas for all input tables."""

# The order must match the order of the series in a landed weather response.
WEATHER_MEASURES = (
    "temp_max",
    "temp_min",
    "temp_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_max",
)
WEATHER_MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in WEATHER_MEASURES)

SCHEMAS = {
    "workbooks": "file_path string, file_bytes binary",
    "sheet_cells": """
        file_name string, sheet string, row_idx int, col_idx int, cell_text string, cell_date date
    """,
    "bed_extract": """
        report_date date, region_name string, trust_code string, trust_name string, metric string,
        raw_value string, file_name string, published_at timestamp_ntz
    """,
    "landed_files": "file_path string, feed string, subject string, extract_date date, body string",
    "metric_map": "metric string, metric_name string, service_name string, service_category string",
    "region_city": "region_name string, city string, is_proxy boolean, other_cities array<string>",
    "fact_daily": """
        report_date date, date_key bigint, org_key bigint, service_key bigint, trust_code string,
        region_name string, metric_name string, metric_value double, reported_at timestamp_ntz
    """,
    "dim_org": "org_key bigint, trust_code string, trust_name string, region_name string",
    "dim_date": """
        date_key bigint, cal_date date, cal_year int, cal_month int, iso_week int,
        weekday_name string, season string, is_weekend boolean
    """,
    "dim_service": "service_key bigint, service_name string, service_category string",
    "weather": f"""
        obs_date date, city string, latitude double, longitude double, {WEATHER_MEASURE_FIELDS}
    """,
    "trends": "week_start date, search_volume int, keyword string",
}

WAREHOUSE_TABLES = (
    "fact_daily",
    "dim_org",
    "dim_date",
    "dim_service",
    "weather",
    "trends",
)


def column_names(table_name: str) -> list[str]:
    """Return a table's column names in declared order, which partitioning does not preserve."""
    return [field.split()[0] for field in SCHEMAS[table_name].split(",")]
