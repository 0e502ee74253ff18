"""Entry points that build the analytical views from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.scratch import scratch_dir
from wardlens.sources.tables import TableFolder, publish_views
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views import capacity, context, dashboard, geography, readings, search
from wardlens.views.days import (
    CONTEXT_COLUMNS,
    MEASURES,
    REGION_DAY_KEYS,
    TRUST_DAY_KEYS,
    region_days,
    trust_days,
)


def capacity_features(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish each trust-day's beds, rates, pressure flag, history and context as a view."""
    view = capacity.capacity_view(TableFolder(spark, data_dir), thresholds)
    publish_views({dashboard.CAPACITY_TABLE: view})
    return spark.table(dashboard.CAPACITY_TABLE)


def build_feature_table(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build model-ready features per trust and day."""
    return capacity.model_features(
        capacity.capacity_view(TableFolder(spark, data_dir), thresholds)
    )


def build_calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and lags by calendar day, so date gaps don't distort them."""
    return capacity.calendar_features(trust_days(TableFolder(spark, data_dir)))


def publish_dashboard_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the three dashboard views, and return the trust-level one."""
    output_dir = output_dir or scratch_dir(spark, "dashboard")
    dashboard.materialize_source_tables(
        TableFolder(spark, data_dir), output_dir, thresholds
    )
    return dashboard.publish(spark, output_dir)["hospital_capacity"]


def regional_pressure(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each region's daily beds, weighted occupancy and share of trusts under pressure."""
    regional_metrics = _load_region_days_with_context(spark, data_dir, thresholds)
    return dashboard.select_view("regional_pressure", regional_metrics)


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily patient totals with its weather and search interest."""
    return dashboard.select_view(
        "demand_drivers", _load_region_days_with_context(spark, data_dir)
    )


def build_regional_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather and search interest for every date and region with a report."""
    return _load_region_days_with_context(spark, data_dir).select(
        *REGION_DAY_KEYS, *CONTEXT_COLUMNS
    )


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot general, critical care, flu and RSV bed metrics to one row per trust-day."""
    daily_metrics = trust_days(TableFolder(spark, data_dir))
    return daily_metrics.select(
        *TRUST_DAY_KEYS, "trust_code", "trust_name", "region_name", *MEASURES
    )


def enriched_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading enriched with its organisation, local weather and search interest."""
    return readings.enrich_readings(TableFolder(spark, data_dir))


def impute_regional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null metric values with the mean for their region, date and metric."""
    return readings.fill_with_regional_mean(TableFolder(spark, data_dir)["fact_daily"])


def pivot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly search interest to one column per tracked keyword."""
    return search.pivot_keywords(TableFolder(spark, data_dir)["trends"])


def expand_weekly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand weekly search interest to daily rows for the dates in the date dimension."""
    tables = TableFolder(spark, data_dir)
    return search.expand_weeks_to_days(tables["trends"], tables["dim_date"])


def attach_weekly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date with one volume per tracked keyword, null if no week covers it."""
    tables = TableFolder(spark, data_dir)
    return search.compute_calendar_interest(tables["trends"], tables["dim_date"])


def smooth_weekly_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily search interest with a seven-day rolling mean."""
    return search.smooth_interest(TableFolder(spark, data_dir)["trends"])


def trusts_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trusts in each region, sorted by descending count."""
    counts = geography.count_trusts_by_region(TableFolder(spark, data_dir)["dim_org"])
    return counts.orderBy(F.desc("trust_count"), "region_name")


def map_regions_to_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's trust count, weather city and coverage (direct, proxy or unmapped)."""
    tables = TableFolder(spark, data_dir)
    return geography.get_weather_coverage(tables["dim_org"], tables["region_city"])


def weather_records_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather records by region and city, excluding proxy mappings."""
    tables = TableFolder(spark, data_dir)
    return geography.count_weather_records(tables["weather"], tables["region_city"])


def _load_region_days_with_context(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return context.with_regional_context(
        region_days(trust_days(tables, thresholds)), tables
    )
