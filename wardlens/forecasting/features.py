"""Point-in-time features for week-ahead models, using only data available on the forecast date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK, WEEKDAY_NAMES
from wardlens.functions.rates import clamp
from wardlens.operators.series import calendar_window, value_at_day_offset
from wardlens.sources.scratch import stage
from wardlens.sources.tables import Tables
from wardlens.views.context import daily_city_weather, with_trust_cities, with_city_days
from wardlens.views.days import filter_known_regions, region_days, get_valid_trust_days
from wardlens.views.search import with_flu_interest

HORIZON_DAYS = 7

_WEEKDAY_FEATURES = [f"is_{name.lower()}" for name in WEEKDAY_NAMES]

# All features except the weekday flags are differences, so 0 is a neutral fill value for nulls.
FEATURES = [
    "gap_to_week_mean",
    "gap_to_month_mean",
    "gap_to_overall_mean",
    "gap_to_last_week",
    "recent_warmth",
    "earlier_warmth",
    "search_growth",
    *_WEEKDAY_FEATURES,
]

# Rates below 0 or above this value are treated as reporting errors.
MAX_RATE = 1.5

# Prior for the mean absolute weekly change, weighted as seven observations to smooth short series.
_PRIOR_VOLATILITY = 0.02


def build_trust_examples(tables: Tables, max_rate: float = MAX_RATE) -> DataFrame:
    """Build features and labels for every valid trust-day.

    Rates used in features and training labels are clamped to [0, ``max_rate``] so that data entry
    errors don't distort the fit. No rows are dropped, and the current and actual rates are as reported.
    """
    daily_df = get_valid_trust_days(with_trust_cities(tables))
    daily_df = daily_df.withColumnRenamed("ga_occupancy_rate", "current_rate")
    return _build_examples(daily_df, "org_key", tables, max_rate)


def build_region_examples(tables: Tables, max_rate: float = MAX_RATE) -> DataFrame:
    """Build features and labels for every region-day, aggregated from valid trust-days."""
    daily_df = region_days(filter_known_regions(get_valid_trust_days(tables)))
    daily_df = daily_df.withColumnRenamed("region_occupancy_rate", "current_rate")
    return _build_examples(daily_df, "region_name", tables, max_rate)


def _build_examples(
    daily_df: DataFrame, key_col: str, tables: Tables, max_rate: float
) -> DataFrame:
    """Build each day's point-in-time features and week-ahead label (null if unknown).

    The result is staged because both training and scoring read it.
    """
    date_window = calendar_window([key_col], "report_date")
    expanding_window = date_window.rangeBetween(Window.unboundedPreceding, 0)
    level = F.col("level")
    abs_change = F.abs("gap_to_last_week")
    total_abs_change = (
        F.zeroifnull(F.sum(abs_change).over(expanding_window))
        + DAYS_PER_WEEK * _PRIOR_VOLATILITY
    )
    history_df = (
        daily_df.withColumn("level", clamp(F.col("current_rate"), 0.0, max_rate))
        .withColumns(
            {
                "gap_to_week_mean": F.avg(level).over(date_window.rangeBetween(-6, 0))
                - level,
                "gap_to_month_mean": F.avg(level).over(date_window.rangeBetween(-27, 0))
                - level,
                "gap_to_overall_mean": F.avg(level).over(expanding_window) - level,
                "gap_to_last_week": value_at_day_offset(
                    "level", -DAYS_PER_WEEK, date_window
                )
                - level,
                "actual_rate": value_at_day_offset(
                    "current_rate", HORIZON_DAYS, date_window
                ),
            }
        )
        .withColumn(
            "usual_movement",
            total_abs_change
            / (F.count(abs_change).over(expanding_window) + DAYS_PER_WEEK),
        )
    )

    features_df = with_city_days(
        history_df, tables, _compute_temperature_anomalies(tables["weather"])
    )
    # Weekly search volume is only available after the week ends, so lag it to avoid leakage.
    features_df = with_flu_interest(
        features_df, tables["trends"], "last_full_week", delay=6
    )
    features_df = with_flu_interest(
        features_df, tables["trends"], "week_before", delay=13
    )
    features_df = features_df.withColumn(
        "search_growth", F.col("last_full_week") - F.col("week_before")
    )
    examples_df = features_df.withColumns(
        {
            name: F.weekday("report_date") == index
            for index, name in enumerate(_WEEKDAY_FEATURES)
        }
    ).select(
        key_col,
        "report_date",
        F.date_add("report_date", HORIZON_DAYS).alias("target_date"),
        "current_rate",
        "actual_rate",
        "level",
        (clamp(F.col("actual_rate"), 0.0, max_rate) - level).alias("actual_change"),
        "usual_movement",
        *[F.zeroifnull(F.col(name).cast("double")).alias(name) for name in FEATURES],
    )
    return stage(examples_df, "examples")


def _compute_temperature_anomalies(weather_df: DataFrame) -> DataFrame:
    """Compute each city's temperature anomalies relative to its 28-day rolling mean.

    ``recent_warmth`` covers the latest three days and ``earlier_warmth`` the preceding four.
    """
    date_window = calendar_window(["city"], "obs_date")

    def rolling_mean_temp(start_offset: int, end_offset: int) -> Column:
        return F.avg("temp_mean").over(
            date_window.rangeBetween(start_offset, end_offset)
        )

    return daily_city_weather(weather_df).select(
        "city",
        "obs_date",
        (rolling_mean_temp(-2, 0) - rolling_mean_temp(-27, 0)).alias("recent_warmth"),
        (rolling_mean_temp(-6, -3) - rolling_mean_temp(-27, 0)).alias("earlier_warmth"),
    )
