"""The three dashboard views, with user-facing column names.

Each is a projection of one of two materialized tables: the capacity view or its region-day rollup.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import run_concurrently
from wardlens.sources.formats import write_parquet
from wardlens.sources.tables import Tables, publish_stored
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views.capacity import capacity_view
from wardlens.views.days import REGION_DAY_KEYS, region_days

CAPACITY_TABLE = "capacity_features"
REGION_DAYS_TABLE = "region_days"

# Maps each view name to its source table and select list.
DASHBOARD_VIEWS = {
    "hospital_capacity": (
        CAPACITY_TABLE,
        [
            "report_date",
            "trust_code",
            "trust_name",
            "region_name",
            "ga_beds_open AS beds_open_general_acute",
            "ga_beds_occupied AS beds_occupied_general_acute",
            "ga_occupancy_rate AS occupancy_rate_general_acute",
            "is_high_pressure_event AS flag_high_pressure_event",
            "ga_occupancy_7day_avg AS occupancy_rate_7day_avg",
            "cc_beds_open AS beds_open_critical_care",
            "cc_beds_occupied AS beds_occupied_critical_care",
            "cc_occupancy_rate AS occupancy_rate_critical_care",
            "flu_beds_occupied AS beds_occupied_flu",
            "simulated_flu_beds_spike AS simulated_flu_spike_5pct",
            "region_temp_mean AS weather_temp_mean_c",
            "region_rain_sum AS weather_rain_sum_mm",
            "trend_ae_wait AS trend_ae_wait_score",
            "trend_cold_flu AS trend_cold_flu_score",
        ],
    ),
    "regional_pressure": (
        REGION_DAYS_TABLE,
        [
            *REGION_DAY_KEYS,
            "ga_beds_open AS region_beds_open",
            "ga_beds_occupied AS region_beds_occupied",
            "region_occupancy_rate",
            "count_trusts_high_pressure",
            "count_trusts_reporting",
            # A fraction between 0 and 1, despite the pct_ prefix.
            "count_trusts_high_pressure / count_trusts_reporting AS pct_trusts_under_pressure",
            "region_temp_mean AS region_avg_temp_c",
            "trend_ae_wait AS region_ae_wait_trend",
        ],
    ),
    "demand_drivers": (
        REGION_DAYS_TABLE,
        [
            *REGION_DAY_KEYS,
            "flu_beds_occupied AS total_flu_patients",
            "cc_beds_occupied AS total_critical_care_patients",
            "ga_beds_occupied AS total_ga_patients",
            "region_temp_mean AS avg_temp_c",
            "region_rain_sum AS avg_rain_mm",
            "trend_cold_flu",
            "trend_ae_wait",
        ],
    ),
}


def select_view(name: str, source: DataFrame) -> DataFrame:
    """Project the named dashboard view from a DataFrame with its source table's schema."""
    _, columns = DASHBOARD_VIEWS[name]
    return source.selectExpr(*columns)


def build_unmaterialized_views(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Tables:
    """Build capacity and dashboard views that are recomputed from the facts on every read."""
    capacity = capacity_view(tables, thresholds)
    sources = {CAPACITY_TABLE: capacity, REGION_DAYS_TABLE: region_days(capacity)}
    views = {
        name: select_view(name, sources[source])
        for name, (source, _) in DASHBOARD_VIEWS.items()
    }
    return {CAPACITY_TABLE: capacity, **views}


def materialize_source_tables(
    tables: Tables, output_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> tuple[DataFrame, DataFrame]:
    """Write both source tables so that readers share a snapshot and don't rescan the facts."""
    capacity = write_parquet(
        capacity_view(tables, thresholds), f"{output_dir}/{CAPACITY_TABLE}.parquet"
    )
    return capacity, write_parquet(
        region_days(capacity), f"{output_dir}/{REGION_DAYS_TABLE}.parquet"
    )


def publish(
    spark: SparkSession, source_dir: str, database: str | None = None
) -> Tables:
    """Publish the materialized capacity view and the dashboard views, verifying each is readable."""
    definitions = {CAPACITY_TABLE: (CAPACITY_TABLE, ["*"]), **DASHBOARD_VIEWS}
    views = {
        name: publish_stored(
            spark, name, f"{source_dir}/{source}.parquet", columns, database
        )
        for name, (source, columns) in definitions.items()
    }
    run_concurrently(spark, [view.first for view in views.values()])
    return views
