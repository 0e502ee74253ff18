"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Distinct counts use theta sketches. They are exact up to 16,384 values, have a standard error of
0.8% beyond that, and are unaffected by row order or duplicates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK

_LOG_SKETCH_ENTRIES = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The quantile rank error is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 1000


def metric_profile(fact_daily: DataFrame) -> DataFrame:
    """Profile each metric's row count, date range and estimated trusts, regions and trust-days."""
    region_hash = F.when(F.col("region_name").isNotNull(), F.xxhash64("region_name"))
    hashed_keys = {
        "approx_trusts": F.xxhash64("trust_code"),
        "approx_regions": region_hash,
        "approx_trust_days": F.xxhash64("trust_code", "report_date"),
    }
    return fact_daily.groupBy("metric_name").agg(
        F.count("*").alias("total_records"),
        F.min("report_date").alias("min_date"),
        F.max("report_date").alias("max_date"),
        *[
            F.theta_sketch_estimate(_sketch(key)).alias(name)
            for name, key in hashed_keys.items()
        ],
    )


def metric_quantiles(fact_daily: DataFrame) -> DataFrame:
    """Return each metric's exact count, minimum and maximum, and its approximate quantiles."""
    estimates = F.percentile_approx(
        "metric_value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        fact_daily.filter(F.col("metric_value").isNotNull())
        .groupBy("metric_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("metric_value").alias("min_value"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("metric_value").alias("max_value"),
        )
    )


def daily_pressure_summaries(trust_days_df: DataFrame) -> DataFrame:
    """Count high-pressure trust-days per date and build a theta sketch of their trust codes."""
    trust_hash = F.when(F.col("is_high_pressure_event") == 1, F.xxhash64("trust_code"))
    return trust_days_df.groupBy("report_date").agg(
        F.sum("is_high_pressure_event").alias("pressured_trust_days"),
        _sketch(trust_hash).alias("pressured_trusts"),
    )


def pressure_reach(summaries: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and cumulative distinct counts of high-pressure trusts per date."""
    # An unpartitioned window is safe here: there is only one summary row per date.
    date_window = Window.orderBy(F.unix_date("report_date"))
    windows = {
        "approx_trusts_7_days": date_window.rangeBetween(1 - DAYS_PER_WEEK, 0),
        "approx_trusts_to_date": date_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    estimates = {
        name: F.theta_sketch_estimate(_union_sketches().over(w))
        for name, w in windows.items()
    }
    return summaries.withColumns(estimates).drop("pressured_trusts")


def pressure_reach_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count high-pressure trust-days and estimate distinct trusts over an inclusive date range."""
    return summaries.filter(F.col("report_date").between(start_date, end_date)).agg(
        F.zeroifnull(F.sum("pressured_trust_days")).alias("pressured_trust_days"),
        F.theta_sketch_estimate(_union_sketches()).alias("approx_trusts"),
    )


def _sketch(hashed_key: Column) -> Column:
    """Build a theta sketch. Keys must be hashed first because the sketch ignores empty strings."""
    return F.theta_sketch_agg(hashed_key, _LOG_SKETCH_ENTRIES)


def _union_sketches() -> Column:
    return F.theta_union_agg("pressured_trusts", _LOG_SKETCH_ENTRIES)
