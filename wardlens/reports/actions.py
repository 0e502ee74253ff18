"""Operational reports for alerts, cold snap planning and patient transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.rates import clamp
from wardlens.operators.joins import join_by_date, join_lookup
from wardlens.operators.ordering import running_total
from wardlens.operators.reshape import records
from wardlens.operators.series import summarize_runs
from wardlens.sources.scratch import stage
from wardlens.thresholds import COLD_DAY_C, DEFAULT_THRESHOLDS, Thresholds
from wardlens.views.context import daily_city_weather
from wardlens.views.days import REGION_DAY_KEYS, filter_known_regions, region_days

# Discharge planning starts this many days before a cold snap.
PLANNING_DAYS = 5


def regional_alerts(
    region_days_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per region-day and triggered alert rule. Rule names include the threshold."""
    rate = F.col("region_occupancy_rate")
    temperature = F.col("region_temp_mean")
    cold_limit = float(thresholds.cold_day)
    rules = [
        (f"occupancy_over_{limit * 100:g}", rate, float(limit), rate > limit)
        for limit in sorted({thresholds.alert, thresholds.emergency})
    ]
    rules.append(
        (
            f"cold_under_{cold_limit:g}",
            temperature,
            cold_limit,
            temperature < cold_limit,
        )
    )
    checks = records(
        dict(zip(["alert", "observed", "threshold", "holds"], rule)) for rule in rules
    )
    results = filter_known_regions(region_days_df).select(
        *REGION_DAY_KEYS, F.inline(checks)
    )
    return results.filter("holds").drop("holds")


def cold_snaps(
    weather: DataFrame, region_city: DataFrame, threshold_c: float = COLD_DAY_C
) -> DataFrame:
    """Return each region's runs of consecutive cold days, with their planning dates.

    Runs are computed once per city, then joined to the regions mapped to that city.
    """
    regions = region_city.select("region_name", "city")
    return join_lookup(
        regions, city_snaps(weather, threshold_c), ["city"], "inner"
    ).drop("city")


def city_snaps(weather: DataFrame, threshold_c: float = COLD_DAY_C) -> DataFrame:
    """Return each city's runs of consecutive cold days, with their ``planning_date``."""
    return summarize_runs(
        daily_city_weather(weather).filter(F.col("temp_mean") < threshold_c),
        ["city"],
        "obs_date",
        F.count("*").alias("snap_days"),
        F.min("temp_mean").alias("lowest_temp_c"),
    ).withColumn("planning_date", F.date_sub("start_date", PLANNING_DAYS))


def transfer_plan(valid_trust_days: DataFrame, safe_percent: int = 95) -> DataFrame:
    """Allocate daily patient transfers from regions over their safe limit to those with spare beds.

    The daily total is the lesser of total excess and total spare capacity. Allocation is greedy:
    regions with the largest excess send first, and those with the most spare beds receive first.
    """
    safe_capacity = F.floor(F.col("ga_beds_open") * safe_percent / 100)
    net_excess = F.col("ga_beds_occupied") - safe_capacity
    capacity_df = region_days(filter_known_regions(valid_trust_days)).select(
        *REGION_DAY_KEYS,
        F.col("ga_beds_open").alias("beds_open"),
        F.col("ga_beds_occupied").alias("beds_occupied"),
        F.when(net_excess > 0, net_excess).otherwise(0.0).alias("excess"),
        F.when(net_excess < 0, -net_excess).otherwise(0.0).alias("spare"),
    )
    capacity_df = stage(capacity_df, "regional-room")
    total_transfers = F.least(F.sum("excess"), F.sum("spare")).alias("day_transfers")
    daily_totals = capacity_df.groupBy("report_date").agg(total_transfers)

    imbalance = F.col("excess") + F.col("spare")
    cumulative_df = running_total(
        capacity_df.withColumn("sends", F.col("excess") > 0),
        imbalance,
        "wanted_so_far",
        order=[imbalance.desc(), "region_name"],
        by=["report_date", "sends"],
    )

    def allocate_transfers(limit_col: str) -> Column:
        remaining = F.col("day_transfers") - (F.col("wanted_so_far") - imbalance)
        return clamp(remaining, 0.0, F.col(limit_col))

    return join_by_date(cumulative_df, daily_totals, "report_date").select(
        *capacity_df.columns,
        "day_transfers",
        allocate_transfers("excess").alias("moved_out"),
        allocate_transfers("spare").alias("moved_in"),
    )
