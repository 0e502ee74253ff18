"""Aggregations to the two grains that most analyses use: trust-day and region-day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.rates import occupancy_rate, pressure_flag
from wardlens.operators.reshape import pivot_max_aggregates
from wardlens.sources.tables import Tables
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds

TRUST_DAY_KEYS = ["report_date", "org_key"]
REGION_DAY_KEYS = ["report_date", "region_name"]

# Maps each trust-day column to its source metric name.
GA_MEASURES = {"ga_beds_open": "beds_open", "ga_beds_occupied": "beds_occupied"}
MEASURES = {
    **GA_MEASURES,
    "cc_beds_open": "cc_adult_beds_open",
    "cc_beds_occupied": "cc_adult_beds_occupied",
    "flu_beds_occupied": "flu_beds_occupied",
    "rsv_beds_occupied": "rsv_beds_occupied",
}

# Columns that are constant across all trusts in a region-day.
CONTEXT_COLUMNS = (
    "region_temp_mean",
    "region_rain_sum",
    "trend_ae_wait",
    "trend_cold_flu",
)


def pivot_metrics(fact_daily: DataFrame) -> DataFrame:
    """Pivot to one row per date and organisation key, taking the maximum of each measure.

    A day with only other metrics still produces a row. Partial aggregation runs before the
    shuffle, so a trust that reports every minute rather than once a day doesn't cause skew.
    """
    measures = pivot_max_aggregates("metric_name", "metric_value", MEASURES)
    return fact_daily.groupBy(*TRUST_DAY_KEYS).agg(*measures)


def with_occupancy(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the general and acute occupancy rate and the high-pressure flag."""
    rate = occupancy_rate(F.col("ga_beds_occupied"), F.col("ga_beds_open"))
    flag = pressure_flag(rate, thresholds.high_pressure)
    return df.withColumns({"ga_occupancy_rate": rate, "is_high_pressure_event": flag})


def trust_days(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return measures, occupancy and trust attributes for each trust-day matched in ``dim_org``."""
    daily_metrics = pivot_metrics(tables["fact_daily"]).join(
        tables["dim_org"], "org_key"
    )
    return with_occupancy(daily_metrics, thresholds)


def has_valid_occupancy() -> Column:
    """Return a predicate for trust-days whose rate is measured rather than defaulted or null."""
    return (F.col("ga_beds_open") > 0) & F.col("ga_beds_occupied").isNotNull()


def filter_ga_reports(fact_daily: DataFrame) -> DataFrame:
    """Filter to open and occupied general and acute beds. The predicate is pushed down."""
    return fact_daily.filter(F.col("metric_name").isin(*GA_MEASURES.values()))


def drop_non_ga_measures(df: DataFrame) -> DataFrame:
    """Drop the critical care and infection measures from trust-days."""
    return df.drop(*[measure for measure in MEASURES if measure not in GA_MEASURES])


def get_valid_trust_days(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return general and acute beds for trust-days with positive capacity and known occupancy."""
    ga_tables = {
        "fact_daily": filter_ga_reports(tables["fact_daily"]),
        "dim_org": tables["dim_org"],
    }
    return drop_non_ga_measures(trust_days(ga_tables, thresholds)).filter(
        has_valid_occupancy()
    )


def region_days(df: DataFrame) -> DataFrame:
    """Sum trust-days by date and region, with bed-weighted occupancy and any context columns.

    Trusts with a null region form a single group.
    """
    sums = [F.sum(name).alias(name) for name in MEASURES if name in df.columns]
    context = [
        F.max(name).alias(name) for name in CONTEXT_COLUMNS if name in df.columns
    ]
    rate = occupancy_rate(F.sum("ga_beds_occupied"), F.sum("ga_beds_open"))
    return df.groupBy(*REGION_DAY_KEYS).agg(
        *sums,
        *context,
        rate.alias("region_occupancy_rate"),
        F.count("*").alias("count_trusts_reporting"),
        F.sum("is_high_pressure_event").alias("count_trusts_high_pressure"),
    )


def filter_known_regions(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null region."""
    return df.filter(F.col("region_name").isNotNull())
