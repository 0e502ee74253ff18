"""Date coverage checks for trust reports and city weather data.

Gaps are computed from the dates that are present, which avoids generating rows for missing dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import delay_days
from wardlens.operators.joins import join_by_date
from wardlens.operators.series import gap_before, longest_gap, within_history
from wardlens.sources.scratch import stage
from wardlens.thresholds import HISTORY_DAYS, ON_TIME_DAYS


def trust_completeness(fact_daily: DataFrame, dim_org: DataFrame) -> DataFrame:
    """Measure each organisation's completeness and timeliness over all dates with any report."""
    # A single window partition is safe here: there is only one row per date.
    position = F.row_number().over(Window.orderBy("report_date"))
    calendar = (
        fact_daily.select("report_date").distinct().withColumn("position", position)
    )
    calendar = stage(calendar, "expected-days")
    days_expected = calendar.agg(F.count("*")).scalar()

    daily_delays = (
        fact_daily.filter(F.col("metric_value").isNotNull())
        .groupBy("org_key", "report_date")
        .agg(delay_days(F.min("reported_at"), "report_date").alias("delay"))
    )
    org_stats = (
        join_by_date(daily_delays, calendar, "report_date")
        .withColumn("gap", gap_before("position", ["org_key"]))
        .groupBy("org_key")
        .agg(
            F.count("*").alias("days"),
            F.max("gap").alias("gap"),
            F.max("position").alias("last_position"),
            F.count_if(F.col("delay") > ON_TIME_DAYS).alias("late_days"),
        )
    )
    days_reported = F.zeroifnull("days")
    return dim_org.join(org_stats, "org_key", "left").select(
        "org_key",
        "trust_code",
        days_reported.alias("days_reported"),
        (days_expected - days_reported).alias("days_missing"),
        F.try_divide(days_reported, days_expected).alias("completeness"),
        longest_gap(F.col("gap"), F.col("last_position"), days_expected).alias(
            "longest_gap"
        ),
        F.zeroifnull("late_days").alias("late_days"),
    )


def trailing_history(
    df: DataFrame, date_col: str, as_of: date | None = None, days: int = HISTORY_DAYS
) -> DataFrame:
    """Filter to rows from ``as_of - days`` through ``as_of``, which defaults to the latest date."""
    return df.filter(
        within_history(F.col(date_col), _history_end(df, date_col, as_of), days)
    )


def weather_coverage(weather: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Measure each city's coverage over the lookback window ending on the table's latest date."""
    days_expected = F.lit(days + 1)
    end_date = _history_end(weather, "obs_date")
    position = F.col("position")
    in_window = F.col("position") > 0
    daily_counts = (
        weather.groupBy("city", "obs_date")
        .count()
        .withColumn("start", F.date_sub(end_date, days))
        .withColumn(
            "position", F.greatest(F.datediff("obs_date", "start") + 1, F.lit(0))
        )
        .withColumn("gap", gap_before("position", ["city"]))
    )
    first_gap = F.min(F.when(F.col("gap") > 0, position - F.col("gap")))
    first_missing = F.coalesce(
        first_gap, F.when(F.max(position) < days_expected, F.max(position) + 1)
    )
    return daily_counts.groupBy("city").agg(
        F.sum(F.when(in_window, F.col("count")).otherwise(0)).alias("rows_kept"),
        F.sum(F.when(~in_window, F.col("count")).otherwise(0)).alias("rows_expired"),
        F.count_if(in_window).alias("days_present"),
        (days_expected - F.count_if(in_window)).alias("days_missing"),
        F.date_add(F.max("start"), first_missing - 1).alias("first_missing_date"),
        longest_gap(F.max("gap"), F.max(position), days_expected).alias("longest_gap"),
    )


def _history_end(df: DataFrame, date_col: str, as_of: date | None = None) -> Column:
    return df.agg(F.max(date_col)).scalar() if as_of is None else F.lit(as_of)
