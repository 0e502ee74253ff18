"""Forecasting jobs over a table directory. Output goes to a scratch directory by default.

Jobs that take ``train_before`` save a forecast for every day from that date on, and return those
with a known outcome. Week-ahead models are trained on rates clamped between 0 and ``max_rate``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.forecasting import (
    cold_effect,
    features,
    regressions,
    seasonal,
    week_ahead,
)
from wardlens.forecasting.week_ahead import DEFAULT_TRAIN_BEFORE
from wardlens.sources.scratch import scratch_dir
from wardlens.sources.tables import TableFolder
from wardlens.views.days import region_days, trust_days


def forecast_trust_occupancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    max_rate: float = features.MAX_RATE,
) -> DataFrame:
    """Forecast trust occupancy seven days ahead from history, weather and search interest."""
    examples = features.build_trust_examples(TableFolder(spark, data_dir), max_rate)
    output_dir = output_dir or scratch_dir(spark, "trust-forecast")
    return week_ahead.filter_with_outcome(
        week_ahead.forecast_rates(examples, output_dir, train_before)
    )


def predict_pressure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    max_rate: float = features.MAX_RATE,
) -> DataFrame:
    """Predict each trust's probability of exceeding 92% occupancy in seven days and flag alerts."""
    examples = features.build_trust_examples(TableFolder(spark, data_dir), max_rate)
    output_dir = output_dir or scratch_dir(spark, "alert-forecast")
    scores = week_ahead.forecast_alerts(examples, output_dir, train_before)
    return scores.dropna(subset="actual_high")


def forecast_regional_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    max_rate: float = features.MAX_RATE,
) -> DataFrame:
    """Forecast each region's occupancy seven days ahead, with an 80% prediction interval."""
    examples = features.build_region_examples(TableFolder(spark, data_dir), max_rate)
    output_dir = output_dir or scratch_dir(spark, "region-forecast")
    return week_ahead.filter_with_outcome(
        week_ahead.forecast_bands(examples, output_dir, train_before)
    )


def forecast_coming_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rate: float = features.MAX_RATE,
) -> DataFrame:
    """Forecast each trust's occupancy and alerts for the seven days after the latest report."""
    examples = features.build_trust_examples(TableFolder(spark, data_dir), max_rate)
    return week_ahead.forecast_coming_days(
        examples, output_dir or scratch_dir(spark, "outlook")
    )


def backtest_occupancy_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rate: float = features.MAX_RATE,
) -> DataFrame:
    """Backtest the seven-day forecast month by month against a no-change baseline."""
    examples = features.build_trust_examples(TableFolder(spark, data_dir), max_rate)
    return week_ahead.backtest(examples, output_dir or scratch_dir(spark, "backtest"))


def fit_flu_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each region's flu patient count on search interest and temperature a week earlier."""
    tables = TableFolder(spark, data_dir)
    return regressions.fit_flu_regressions(region_days(trust_days(tables)), tables)


def fit_cold_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rise in critical care demand three to five days after a 5°C drop."""
    tables = TableFolder(spark, data_dir)
    return cold_effect.estimate_cold_weather_effect(trust_days(tables), tables)


def project_threshold_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each trust's five-week trend to flag occupancy above 95% within two weeks."""
    return regressions.forecast_breaches(TableFolder(spark, data_dir))


def forecast_seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next winter's daily general, critical care and flu demand per trust."""
    return seasonal.forecast_winter_demand(TableFolder(spark, data_dir))
