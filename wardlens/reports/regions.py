"""Reports that compare regions with each other and over time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import reporting_week
from wardlens.functions.rates import round_for_comparison, label_above, ratio_of_sums
from wardlens.operators.joins import join_by_date
from wardlens.operators.ordering import rank_within
from wardlens.operators.reshape import pivot_max_aggregates, records
from wardlens.operators.series import calendar_window, value_at_day_offset
from wardlens.sizing import fits_broadcast
from wardlens.sources.tables import Tables
from wardlens.thresholds import ALERT_RATE, DEFAULT_THRESHOLDS, Thresholds
from wardlens.views.days import (
    GA_MEASURES,
    REGION_DAY_KEYS,
    TRUST_DAY_KEYS,
    has_valid_occupancy,
)

# Risk levels, and the mean occupancy above which each applies.
RISK_LEVELS = {"Critical": 0.95, "High": 0.92, "Elevated": 0.90}

INFECTIONS = {"flu": "flu_beds_occupied", "rsv": "rsv_beds_occupied"}

# Patient flow metrics that indicate diversions or delays.
FLOW_METRICS = (
    "ae_closures",
    "ae_diverts",
    "long_stay_7_days",
    "long_stay_14_days",
    "long_stay_21_days",
    "noro_adult_beds_closed",
    "noro_child_beds_closed",
)

# 52 weeks, so that a day is compared with the same weekday.
YEAR_DAYS = 364


def has_many_regions(dim_org: DataFrame) -> bool:
    """Return whether one row per region could overload a task, using trusts as an upper bound."""
    return not fits_broadcast(dim_org.select("region_name"))


def weekly_ranking(region_days_df: DataFrame, many_regions: bool = False) -> DataFrame:
    """Rank regions each week by mean daily occupancy and by high-pressure trust-days."""
    weekly = region_days_df.groupBy(*reporting_week("report_date"), "region_name").agg(
        F.avg("region_occupancy_rate").alias("avg_weekly_occupancy"),
        F.sum("count_trusts_high_pressure").alias("total_high_pressure_days"),
    )
    rank = partial(rank_within, by=["year", "week_num"], large_groups=many_regions)
    weekly = rank(
        weekly, round_for_comparison(F.col("avg_weekly_occupancy")), "pressure_rank"
    )
    weekly = rank(
        weekly, F.col("total_high_pressure_days"), "high_pressure_days_rank", dense=True
    )
    return weekly.orderBy(
        F.desc("year"), F.desc("week_num"), "pressure_rank", "region_name"
    )


def risk_summary(
    region_days_df: DataFrame, alert_rate: float = ALERT_RATE
) -> DataFrame:
    """Return each region's mean daily occupancy, days above ``alert_rate`` and risk level."""
    mean_rate = F.avg("region_occupancy_rate")
    days_above = F.count_if(F.col("region_occupancy_rate") > alert_rate)
    return region_days_df.groupBy("region_name").agg(
        mean_rate.alias("avg_occupancy"),
        days_above.alias("days_above_92"),
        F.count("*").alias("days_observed"),
        F.try_divide(days_above, F.count("*")).alias("share_above_92"),
        label_above(round_for_comparison(mean_rate), RISK_LEVELS, "Moderate").alias(
            "risk_level"
        ),
    )


def seasonal_profile(valid_trust_days: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate occupancy by region, season, month and weekday across all years."""
    calendar_cols = ["season", "cal_month", "weekday_name", "is_weekend"]
    calendar = dim_date.select(F.col("cal_date").alias("report_date"), *calendar_cols)
    return (
        join_by_date(valid_trust_days, calendar, "report_date", "inner")
        .groupBy("region_name", *calendar_cols)
        .agg(
            F.count("*").alias("trust_days"),
            ratio_of_sums("ga_beds_occupied", "ga_beds_open").alias("occupancy_rate"),
            F.avg("is_high_pressure_event").alias("high_pressure_share"),
        )
    )


def infection_share(trust_days_df: DataFrame) -> DataFrame:
    """Compute each infection's share of occupied beds per region-day, among trusts reporting it."""
    infections = records(
        {"infection": infection, "beds": F.col(column)}
        for infection, column in INFECTIONS.items()
    )
    return (
        trust_days_df.filter(F.col("ga_beds_occupied") > 0)
        .select(*REGION_DAY_KEYS, "ga_beds_occupied", F.inline(infections))
        .filter(F.col("beds") >= 0)
        .groupBy(*REGION_DAY_KEYS, "infection")
        .agg(
            F.count("*").alias("trusts_reporting"),
            F.sum("beds").alias("infection_beds"),
            F.sum("ga_beds_occupied").alias("occupied_beds"),
            ratio_of_sums("beds", "ga_beds_occupied").alias("bed_share"),
        )
    )


def year_on_year(valid_trust_days: DataFrame) -> DataFrame:
    """Compare region-days with the same weekday a year earlier, for trusts reporting on both."""
    trust_window = calendar_window(["org_key"], "report_date")
    matched_df = valid_trust_days.select(
        "*",
        value_at_day_offset("ga_beds_occupied", -YEAR_DAYS, trust_window).alias(
            "prior_occupied"
        ),
        value_at_day_offset("ga_beds_open", -YEAR_DAYS, trust_window).alias(
            "prior_open"
        ),
    ).filter(F.col("prior_open").isNotNull())

    rate = ratio_of_sums("ga_beds_occupied", "ga_beds_open")
    prior_rate = ratio_of_sums("prior_occupied", "prior_open")
    occupied = F.sum("ga_beds_occupied")
    prior_occupied = F.sum("prior_occupied")
    pct_change = F.try_divide((occupied - prior_occupied) * 100, prior_occupied)
    return matched_df.groupBy(*REGION_DAY_KEYS).agg(
        F.count("*").alias("matched_trusts"),
        rate.alias("occupancy_rate"),
        prior_rate.alias("prior_occupancy_rate"),
        ((rate - prior_rate) * 100).alias("change_points"),
        F.when(prior_occupied > 0, pct_change).alias("occupied_pct_change"),
    )


def flow_by_pressure(
    tables: Tables, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate each patient flow metric by region and occupancy band.

    Only non-null, non-negative values from valid trust-days are included, so trusts that don't
    report a metric are excluded from its denominators.
    """
    metrics = {**GA_MEASURES, **{metric: metric for metric in FLOW_METRICS}}
    limits = sorted(
        [thresholds.high_pressure, thresholds.alert, thresholds.emergency], reverse=True
    )
    band = label_above(
        F.col("ga_beds_occupied") / F.col("ga_beds_open"),
        {f"over_{limit * 100:g}": limit for limit in limits},
        f"up_to_{limits[-1] * 100:g}",
    )
    flow_values = records(
        {"metric_name": name, "figure": F.col(name)} for name in FLOW_METRICS
    )
    return (
        tables["fact_daily"]
        .filter(F.col("metric_name").isin(*metrics.values()))
        .groupBy(*TRUST_DAY_KEYS)
        .agg(*pivot_max_aggregates("metric_name", "metric_value", metrics))
        .filter(has_valid_occupancy())
        .join(tables["dim_org"], "org_key")
        .select(
            "region_name",
            "ga_beds_open",
            band.alias("occupancy_band"),
            F.inline(flow_values),
        )
        .filter(F.col("figure") >= 0)
        .groupBy("region_name", "metric_name", "occupancy_band")
        .agg(
            F.count("*").alias("trust_days"),
            F.count_if(F.col("figure") > 0).alias("days_affected"),
            F.avg("figure").alias("mean_value"),
            (100 * ratio_of_sums("figure", "ga_beds_open")).alias("per_100_beds"),
        )
    )
