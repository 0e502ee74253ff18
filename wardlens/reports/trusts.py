"""Trust-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import reporting_week
from wardlens.functions.rates import classify_deviation, date_of_peak, ratio_of_sums
from wardlens.operators.joins import join_lookup
from wardlens.operators.series import summarize_runs
from wardlens.sources.tables import Tables
from wardlens.thresholds import PEER_TOLERANCE
from wardlens.views.days import (
    REGION_DAY_KEYS,
    TRUST_DAY_KEYS,
    filter_known_regions,
    region_days,
)


def compare_to_region(
    trust_days: DataFrame, tolerance: float = PEER_TOLERANCE
) -> DataFrame:
    """Compare each trust's daily occupancy rate with its region's weighted rate.

    The regional rate includes the trust itself. ``variance_from_regional_avg`` is the trust rate
    minus the regional rate. ``trust_days`` is scanned twice, so materialize it first.
    """
    trust_days = filter_known_regions(trust_days)
    region_rates = region_days(trust_days).select(
        *REGION_DAY_KEYS, "region_occupancy_rate"
    )
    trust_rate = F.col("ga_occupancy_rate")
    region_rate = F.col("region_occupancy_rate")
    return (
        join_lookup(
            trust_days.filter(trust_rate.isNotNull()),
            region_rates,
            REGION_DAY_KEYS,
            "inner",
        )
        .select(
            *TRUST_DAY_KEYS,
            "trust_code",
            "trust_name",
            "region_name",
            trust_rate.alias("trust_occupancy"),
            region_rate.alias("regional_average"),
            (trust_rate - region_rate).alias("variance_from_regional_avg"),
            classify_deviation(trust_rate, region_rate, tolerance).alias(
                "performance_status"
            ),
        )
        .orderBy(F.desc("report_date"), F.desc("variance_from_regional_avg"), "org_key")
    )


def pressure_spells(usable_days: DataFrame) -> DataFrame:
    """Summarize consecutive days above the high-pressure threshold. A missing day ends a spell."""
    spells = summarize_runs(
        usable_days.filter(F.col("is_high_pressure_event") == 1),
        ["org_key", "trust_code", "region_name"],
        "report_date",
        F.count("*").alias("spell_days"),
        F.avg("ga_occupancy_rate").alias("mean_rate"),
        F.max("ga_occupancy_rate").alias("peak_rate"),
        date_of_peak("ga_occupancy_rate", "report_date").alias("peak_date"),
    )
    leading_cols = ["org_key", "start_date", "end_date"]
    return spells.select(*leading_cols, *spells.drop(*leading_cols).columns)


def top_trusts_by_occupancy(usable_days: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` trusts by occupancy per region and week, with ties broken by lowest key.

    Spark applies the limit within each partition before the shuffle, so a large region does not
    cause skew.
    """
    rank_window = Window.partitionBy("year", "week_num", "region_name").orderBy(
        F.desc("weekly_occupancy"), "org_key"
    )
    return (
        usable_days.groupBy(
            *reporting_week("report_date"), "region_name", "org_key", "trust_code"
        )
        .agg(
            ratio_of_sums("ga_beds_occupied", "ga_beds_open").alias("weekly_occupancy"),
            F.count("*").alias("days_reported"),
        )
        .select(
            "year",
            "week_num",
            "region_name",
            F.row_number().over(rank_window).alias("place"),
            "org_key",
            "trust_code",
            "weekly_occupancy",
            "days_reported",
        )
        .filter(F.col("place") <= top_n)
    )


def service_load(tables: Tables) -> DataFrame:
    """Compute the mean and peak of the daily maximum value per trust, service and metric."""
    group_keys = ["org_key", "service_key", "metric_name"]
    load_stats = (
        tables["fact_daily"]
        .filter(F.col("metric_value").isNotNull())
        .groupBy(*group_keys, "report_date")
        .agg(F.max("metric_value").alias("figure"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("days_reported"),
            F.avg("figure").alias("mean_value"),
            F.max("figure").alias("peak_value"),
            date_of_peak("figure", "report_date").alias("peak_date"),
        )
    )
    with_org = load_stats.join(tables["dim_org"], "org_key")
    enriched = join_lookup(
        with_org,
        tables["dim_service"],
        ["service_key"],
        "inner",
        skewed_like=tables["fact_daily"],
    )
    dim_cols = ["trust_code", "region_name", "service_name", "service_category"]
    return enriched.select(
        *group_keys, *dim_cols, *load_stats.drop(*group_keys).columns
    )
