"""Reports on the hospital system as a whole."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import thresholds
from wardlens.functions.calendar import reporting_week
from wardlens.functions.rates import (
    round_for_comparison,
    occupancy_rate,
    percent_of,
    ratio_of_sums,
)
from wardlens.views.days import CONTEXT_COLUMNS, REGION_DAY_KEYS

_SUM_COLUMNS = (
    "ga_beds_open",
    "ga_beds_occupied",
    "is_high_pressure_event",
    "cc_beds_occupied",
    "flu_beds_occupied",
)


def daily_overview(trust_days_df: DataFrame) -> DataFrame:
    """Aggregate enriched trust-days into daily bed, pressure and context metrics, latest first.

    Temperature is averaged over trust-days, so larger regions have more weight. Unlike the trust
    and region rates, the system occupancy rate is null when there is no capacity.
    """
    return merge_overview_aggregates(overview_partial_aggregates(trust_days_df))


def overview_partial_aggregates(trust_days_df: DataFrame) -> DataFrame:
    """Pre-aggregate trust-days to region-days to reduce the cost of joining context columns.

    A trust code can appear in multiple regions, so distinct ``codes`` are counted per date in the
    same pass and stored in that date's null-region row.
    """
    context_cols = [name for name in CONTEXT_COLUMNS if name in trust_days_df.columns]
    code_day_keys = ["report_date", "trust_code"]
    grouped = trust_days_df.groupingSets(
        [REGION_DAY_KEYS, code_day_keys], *REGION_DAY_KEYS, "trust_code"
    ).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        *[F.max(name).alias(name) for name in context_cols],
        F.count("*").alias("trust_days"),
    )
    is_region = F.isnull("trust_code")
    return grouped.groupBy(*REGION_DAY_KEYS).agg(
        *[
            F.sum(F.when(is_region, F.col(name))).alias(name)
            for name in (*_SUM_COLUMNS, "trust_days")
        ],
        *[F.max(F.when(is_region, F.col(name))).alias(name) for name in context_cols],
        F.count("trust_code").alias("codes"),
    )


def merge_overview_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates into the daily overview. Context columns must already be joined."""
    temp_weight = F.when(F.isnotnull("region_temp_mean"), F.col("trust_days"))
    weighted_temp_sum = F.sum(F.col("region_temp_mean") * F.col("trust_days"))
    return (
        partial_aggs.groupBy("report_date")
        .agg(
            F.sum("ga_beds_open").alias("system_total_beds"),
            F.sum("ga_beds_occupied").alias("system_occupied_beds"),
            ratio_of_sums("ga_beds_occupied", "ga_beds_open").alias(
                "system_occupancy_rate"
            ),
            F.sum("is_high_pressure_event").alias("trusts_under_pressure"),
            F.sum("codes").alias("total_trusts_reporting"),
            F.sum("cc_beds_occupied").alias("cc_patients"),
            F.sum("flu_beds_occupied").alias("flu_patients"),
            F.try_divide(weighted_temp_sum, F.sum(temp_weight)).alias(
                "avg_temperature_c"
            ),
            F.max("trend_cold_flu").alias("flu_search_trend"),
        )
        .orderBy(F.desc("report_date"))
    )


def weekly_change(region_days_df: DataFrame) -> DataFrame:
    """Compare each week to the prior observed week, latest first. Partial weeks aren't adjusted."""
    weekly = region_days_df.groupBy(*reporting_week("report_date")).agg(
        F.min("report_date").alias("week_start_date"),
        F.sum("ga_beds_occupied").alias("total_weekly_occupied"),
        F.avg("region_occupancy_rate").alias("avg_weekly_occupancy"),
    )
    # An unpartitioned window is safe here: there are at most 54 rows per year.
    week_window = Window.orderBy("year", "week_num")
    beds_change = F.col("total_weekly_occupied") - F.col("prev_week_occupied")
    rate_change = F.col("avg_weekly_occupancy") - F.col("prev_week_occupancy")
    return (
        weekly.select(
            "*",
            F.lag("total_weekly_occupied")
            .over(week_window)
            .alias("prev_week_occupied"),
            F.lag("avg_weekly_occupancy")
            .over(week_window)
            .alias("prev_week_occupancy"),
        )
        .select(
            "*",
            beds_change.alias("wow_change_occupied"),
            percent_of(beds_change, F.col("prev_week_occupied")).alias(
                "wow_pct_change"
            ),
            (rate_change * 100).alias("occupancy_change_points"),
        )
        .orderBy(F.desc("year"), F.desc("week_num"))
    )


def headline_figures(
    trust_days_df: DataFrame, alert_rate: float = thresholds.ALERT_RATE
) -> DataFrame:
    """Return one KPI row: occupancy, trusts averaging above ``alert_rate`` and peak region-day."""
    # Grouping sets produce a row per trust (with a null date) and per region-day in a single pass.
    grouped = trust_days_df.groupingSets(
        [["trust_code"], REGION_DAY_KEYS], "trust_code", *REGION_DAY_KEYS
    ).agg(
        F.avg("ga_occupancy_rate").alias("mean_rate"),
        F.sum("ga_beds_occupied").alias("occupied"),
        F.sum("ga_beds_open").alias("open"),
    )
    is_trust = F.col("report_date").isNull()
    mean_rate, occupied, capacity = (
        F.when(is_trust, F.col(name)) for name in ("mean_rate", "occupied", "open")
    )
    rate = occupancy_rate(F.col("occupied"), F.col("open"))
    candidate = F.struct(-rate, *REGION_DAY_KEYS, rate.alias("rate"))
    peak = F.min(F.when(F.col("region_name").isNotNull() & rate.isNotNull(), candidate))
    trusts_above_threshold = F.count_if(round_for_comparison(mean_rate) > alert_rate)
    return grouped.agg(
        F.try_divide(F.sum(occupied), F.sum(capacity)).alias("occupancy_rate"),
        F.count(mean_rate).alias("trusts"),
        trusts_above_threshold.alias("trusts_above_92"),
        F.try_divide(trusts_above_threshold, F.count(mean_rate)).alias(
            "share_above_92"
        ),
        peak["rate"].alias("peak_rate"),
        peak["region_name"].alias("peak_region"),
        peak["report_date"].alias("peak_date"),
    )
