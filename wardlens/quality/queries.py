"""Data quality queries over a table directory. ``output_dir`` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.quality import audit, coverage, integrity, profiles, sketches
from wardlens.sources.formats import write_parquet
from wardlens.sources.schemas import WAREHOUSE_TABLES
from wardlens.sources.scratch import scratch_dir
from wardlens.sources.tables import TableFolder
from wardlens.views.days import trust_days


def audit_warehouse_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all integrity checks and write a scorecard with the detailed findings."""
    return audit.run_audit(
        TableFolder(spark, data_dir), output_dir or scratch_dir(spark, "audit")
    )


def quarantine_orphan_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine fact rows that fail dimension lookups and return them with rejection reasons."""
    output_dir = output_dir or scratch_dir(spark, "fact-quarantine")
    _, rejected = audit.quarantine_orphans(TableFolder(spark, data_dir), output_dir)
    return rejected.drop("date_key", "region_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per fact whose organisation, service or date key has no dimension match."""
    return integrity.count_orphans(TableFolder(spark, data_dir))


def check_nulls_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per fact with null or negative measures."""
    return integrity.count_nulls_and_negatives(
        TableFolder(spark, data_dir)["fact_daily"]
    )


def check_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much occupied beds exceed open beds."""
    return integrity.count_over_capacity(TableFolder(spark, data_dir)["fact_daily"])


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dimension's row count with its distinct trust codes or service categories."""
    return integrity.count_business_keys(TableFolder(spark, data_dir))


def check_code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trust codes mapped to multiple names, and names mapped to multiple codes."""
    return integrity.code_name_conflicts(TableFolder(spark, data_dir)["dim_org"])


def check_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each date-named column has a suitable data type and contains valid dates."""
    date_tables = TableFolder(spark, data_dir).as_stored(
        [*profiles.DATE_COLUMNS, "dim_date"]
    )
    return profiles.date_column_profile(date_tables)


def nulls_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that report null values, most affected first."""
    return integrity.nulls_per_region(TableFolder(spark, data_dir)["fact_daily"])


def nulls_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with more than 50 null values, most affected first."""
    return integrity.null_heavy_days(TableFolder(spark, data_dir)["fact_daily"])


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reporting completeness and timeliness for each trust."""
    tables = TableFolder(spark, data_dir)
    return coverage.trust_completeness(tables["fact_daily"], tables["dim_org"])


def weather_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city's weather data coverage over the trailing 730-day window."""
    return coverage.weather_coverage(TableFolder(spark, data_dir)["weather"])


def filter_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather rows within 730 days of the latest observation."""
    return coverage.trailing_history(
        TableFolder(spark, data_dir)["weather"], "obs_date"
    )


def summarize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, date range and distinct keys of each fact and external table."""
    return profiles.warehouse_summary(TableFolder(spark, data_dir))


def date_range_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of the bed, weather and search data to check their alignment."""
    return profiles.date_ranges(TableFolder(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each warehouse column's position, data type, nulls and maximum string length."""
    return profiles.column_profile(
        TableFolder(spark, data_dir).as_stored(WAREHOUSE_TABLES)
    )


def describe_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for numeric weather and search columns."""
    tables = TableFolder(spark, data_dir)
    return profiles.numeric_profile(
        {name: tables[name] for name in ("weather", "trends")}
    )


def domain_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each metric, region, city and keyword."""
    return profiles.domain_counts(TableFolder(spark, data_dir))


def latest_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 fact rows, selected deterministically."""
    return profiles.preview_latest_rows(TableFolder(spark, data_dir)["fact_daily"])


def approx_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric using approximate distinct counts."""
    return sketches.metric_profile(TableFolder(spark, data_dir)["fact_daily"])


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each reported metric."""
    return sketches.metric_quantiles(TableFolder(spark, data_dir)["fact_daily"])


def approx_pressure_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct trusts under high pressure."""
    summaries = sketches.daily_pressure_summaries(
        trust_days(TableFolder(spark, data_dir))
    )
    path = f"{output_dir or scratch_dir(spark, 'reach')}/pressure_summaries.parquet"
    return sketches.pressure_reach(write_parquet(summaries, path))
