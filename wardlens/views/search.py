"""Resample weekly national search interest to daily grain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK
from wardlens.operators.joins import join_by_date
from wardlens.operators.reshape import pivot_max_aggregates
from wardlens.operators.series import calendar_window, explode_week_to_days

# Maps each search interest column to its tracked keyword.
KEYWORDS = {
    "trend_ae_wait": "A&E wait times",
    "trend_cold_flu": "cold and flu",
    "trend_emergency": "emergency room",
    "trend_fever": "fever",
    "trend_flu_symptoms": "flu symptoms",
}
FLU_KEYWORD = KEYWORDS["trend_cold_flu"]


def pivot_keywords(
    trends: DataFrame, keywords: Mapping[str, str] = KEYWORDS
) -> DataFrame:
    """Pivot to each keyword's maximum volume per week, keeping weeks with no tracked keywords."""
    volumes = pivot_max_aggregates("keyword", "search_volume", keywords)
    return trends.groupBy("week_start").agg(*volumes)


def expand_weeks_to_days(trends: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Explode each week to one row per calendar date. Overlapping weeks aren't deduplicated."""
    daily_interest = explode_week_to_days(
        pivot_keywords(trends), "week_start", "cal_date"
    )
    return filter_calendar_dates(daily_interest, dim_date, "cal_date").select(
        "cal_date", "week_start", *KEYWORDS
    )


def compute_daily_interest(
    trends: DataFrame, keywords: Mapping[str, str], delay: int = 0
) -> DataFrame:
    """Return each keyword's maximum volume per ``report_date`` across the weeks covering it.

    ``delay`` lags the search interest by that many days.
    """
    tracked = trends.filter(F.col("keyword").isin(*keywords.values()))
    return (
        explode_week_to_days(tracked, "week_start", "covered")
        .groupBy(F.date_add("covered", delay).alias("report_date"))
        .agg(*pivot_max_aggregates("keyword", "search_volume", keywords))
    )


def compute_calendar_interest(trends: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return one row of search interest per calendar date, with no forward fill past each week."""
    interest = compute_daily_interest(trends, KEYWORDS).withColumnRenamed(
        "report_date", "cal_date"
    )
    return join_by_date(dim_date.select("cal_date"), interest, "cal_date")


def with_flu_interest(
    df: DataFrame, trends: DataFrame, output_col: str, delay: int = 0
) -> DataFrame:
    """Add flu search interest, lagged by ``delay`` days from each row's ``report_date``."""
    return join_by_date(
        df,
        compute_daily_interest(trends, {output_col: FLU_KEYWORD}, delay),
        "report_date",
    )


def filter_calendar_dates(
    df: DataFrame, dim_date: DataFrame, date_col: str
) -> DataFrame:
    """Filter to rows whose date exists in the date dimension."""
    calendar = dim_date.select(F.col("cal_date").alias(date_col))
    return join_by_date(df, calendar, date_col, "left_semi")


def smooth_interest(trends: DataFrame, window_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Return each keyword's daily volume with a trailing mean to smooth weekly step changes."""
    trailing_window = calendar_window(["keyword"], "cal_date").rangeBetween(
        1 - window_days, 0
    )
    return (
        explode_week_to_days(trends, "week_start", "cal_date")
        .groupBy("keyword", "cal_date")
        .agg(F.max("search_volume").alias("daily_volume"))
        .select(
            "*",
            F.avg("daily_volume").over(trailing_window).alias("smoothed_volume"),
            F.count("daily_volume").over(trailing_window).alias("days_used"),
        )
    )
