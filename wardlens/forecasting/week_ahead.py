"""Seven-day occupancy forecasts: point estimates, prediction intervals and alert probabilities.

One model is shared by all trusts or regions. It is trained only on outcomes known before
``train_before`` and forecasts from that date on, including the latest days, whose outcome is not
yet known. Every job saves its model and scores with the saved copy.
"""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.forecasting.features import FEATURES, HORIZON_DAYS
from wardlens.functions.calendar import date_literal, date_sequence
from wardlens.operators.reshape import records
from wardlens.session import run_concurrently
from wardlens.sources import filesystem
from wardlens.sources.formats import write_parquet
from wardlens.sources.tables import literal_table
from wardlens.thresholds import ALERT_RATE

# The cutoff falls between two winters, so the model trains on one and forecasts the next.
DEFAULT_TRAIN_BEFORE = date(2024, 7, 1)

# Regions are correlated and give few independent samples, so their model is regularized more.
TRUST_PENALTY = 0.004
REGION_PENALTY = 0.02
ALERT_PENALTY = 0.001

BAND_COVERAGE = 0.8
ALERT_PROBABILITY = 0.5

# A trust is forecast if it has a valid report within this many days of the latest report date.
ACTIVE_DAYS = 28

_DATE_COLUMNS = ["report_date", "target_date"]
_RATE_COLUMNS = ["current_rate", "actual_rate"]
_FORECAST_SCHEMA = """
    org_key bigint, report_date date, target_date date, current_rate double, actual_rate double,
    predicted_rate double, month_start date
"""


def filter_known_before(examples: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the examples whose outcome was known before the cutoff date."""
    return filter_with_outcome(examples).filter(
        F.col("target_date") < F.lit(cutoff_date)
    )


def filter_with_outcome(df: DataFrame) -> DataFrame:
    """Return the examples or forecasts that have an actual rate for their target date."""
    return df.filter(F.col("actual_rate").isNotNull())


def train_rate_model(
    training: DataFrame, path: str, penalty: float = TRUST_PENALTY
) -> None:
    """Fit and save a ridge regression of the weekly change in occupancy rate.

    The model has no intercept, so regularization shrinks its predictions towards no change. With no
    training examples, it predicts no change.
    """
    train_df = _build_training_data(
        training, [F.col(name) for name in FEATURES], F.col("actual_change"), [0.0]
    )
    model = LinearRegression(regParam=penalty, fitIntercept=False, solver="normal").fit(
        train_df
    )
    model.write().overwrite().save(path)


def predict_rates(examples: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_rate`` from a saved model."""
    features_df = examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
    scored_df = LinearRegressionModel.load(path).transform(features_df)
    predicted_rate = F.col("current_rate") + F.col("prediction")
    return scored_df.select(*examples.columns, predicted_rate.alias("predicted_rate"))


def train_alert_model(training: DataFrame, path: str) -> None:
    """Fit and save a logistic regression for occupancy above 92%. With no data, it predicts 0.5."""
    train_df = _build_training_data(
        training, _alert_features(), _exceeds_alert_rate(), [0.0, 1.0]
    )
    LogisticRegression(regParam=ALERT_PENALTY).fit(train_df).write().overwrite().save(
        path
    )


def predict_alerts(examples: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` and ``alert`` from a saved model."""
    features_df = examples.withColumn(
        "features", array_to_vector(F.array(*_alert_features()))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return (
        LogisticRegressionModel.load(path)
        .transform(features_df)
        .select(*examples.columns, probability.alias("probability"))
        .withColumn("alert", F.col("probability") >= ALERT_PROBABILITY)
    )


def forecast_rates(
    examples: DataFrame, output_dir: str, train_before: date
) -> DataFrame:
    """Train and save a trust occupancy ``model``, then write and return its ``forecasts``."""
    model_path = f"{output_dir}/model"
    train_rate_model(filter_known_before(examples, train_before), model_path)
    forecasts = _predict_trust_rates(
        _filter_from_date(examples, train_before), model_path
    )
    return write_parquet(forecasts, f"{output_dir}/forecasts.parquet")


def forecast_bands(
    examples: DataFrame, output_dir: str, train_before: date
) -> DataFrame:
    """Save a regional occupancy ``model`` and its ``forecasts`` with an 80% prediction interval.

    The margin is a multiple of the region's typical weekly change, so small, volatile regions get
    wider intervals. The multiplier is calibrated on the actual weekly changes in the training data,
    because in-sample residuals would underestimate the forecast error.
    """
    model_path = f"{output_dir}/model"
    training = filter_known_before(examples, train_before)
    train_rate_model(training, model_path, REGION_PENALTY)

    relative_change = F.abs("actual_change") / F.col("usual_movement")
    multiplier = training.agg(
        F.percentile_approx(relative_change, BAND_COVERAGE)
    ).scalar()
    # Default to 1.6: 80% of normally distributed errors lie within 1.6 mean absolute errors.
    margin = F.coalesce(multiplier, F.lit(1.6)) * F.col("usual_movement")
    forecasts = predict_rates(
        _filter_from_date(examples, train_before), model_path
    ).select(
        "region_name",
        *_DATE_COLUMNS,
        *_RATE_COLUMNS,
        (F.col("predicted_rate") - margin).alias("lower_rate"),
        "predicted_rate",
        (F.col("predicted_rate") + margin).alias("upper_rate"),
    )
    return write_parquet(forecasts, f"{output_dir}/forecasts.parquet")


def forecast_alerts(
    examples: DataFrame, output_dir: str, train_before: date
) -> DataFrame:
    """Save a ``model`` for occupancy above 92% and its ``alerts``; return all scored rows."""
    model_path = f"{output_dir}/model"
    train_alert_model(filter_known_before(examples, train_before), model_path)
    scores = predict_alerts(
        _filter_from_date(examples, train_before), model_path
    ).select(
        "org_key",
        *_DATE_COLUMNS,
        _exceeds_alert_rate().alias("actual_high"),
        "probability",
        "alert",
    )
    write_parquet(scores.filter("alert"), f"{output_dir}/alerts.parquet")
    return scores


def forecast_coming_days(
    examples: DataFrame, output_dir: str, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Train on all history and save every active trust's forecast for each of the next 7 days.

    Each date is forecast from the report a week earlier, falling back to the trust's latest valid
    report if that one is missing or invalid. ``report_date`` is the date of the report used, and
    ``report_age_days`` is the number of days from it to the target date.
    """
    rate_model_path = f"{output_dir}/rate_model"
    alert_model_path = f"{output_dir}/alert_model"
    run_concurrently(
        examples.sparkSession,
        [
            partial(train_rate_model, filter_with_outcome(examples), rate_model_path),
            partial(train_alert_model, filter_with_outcome(examples), alert_model_path),
        ],
    )
    future_examples = _build_future_examples(examples, active_days)
    report_age = F.datediff("target_date", "report_date").alias("report_age_days")
    outlook = predict_alerts(
        predict_rates(future_examples, rate_model_path), alert_model_path
    ).select(
        "org_key",
        *_DATE_COLUMNS,
        report_age,
        "current_rate",
        "predicted_rate",
        "probability",
        "alert",
    )
    return write_parquet(outlook, f"{output_dir}/outlook.parquet")


def _build_future_examples(examples: DataFrame, active_days: int) -> DataFrame:
    latest_date = date_literal(examples.agg(F.max("report_date")).first()[0])
    matches_horizon = F.datediff("target_date", "report_date") == HORIZON_DAYS
    priority_window = Window.partitionBy("org_key", "target_date").orderBy(
        matches_horizon.desc(), F.desc("report_date")
    )
    return (
        examples.filter(F.col("report_date") > F.date_sub(latest_date, active_days))
        .withColumn(
            "target_date",
            F.explode(date_sequence(F.date_add(latest_date, 1), HORIZON_DAYS)),
        )
        .withColumn("choice", F.row_number().over(priority_window))
        .filter(F.col("choice") == 1)
        .drop("choice")
    )


def backtest(examples: DataFrame, output_dir: str) -> DataFrame:
    """Backtest the trust forecast month by month against a no-change baseline.

    Each month's model is trained on outcomes known before the month began. Models and forecasts
    are saved per month, and the errors are computed from the saved forecasts.
    """
    spark, examples = examples.sparkSession, filter_with_outcome(examples)
    train_counts = _count_training_examples_by_month(examples)
    forecast_dir = f"{output_dir}/forecasts"
    filesystem.make_folder(spark, forecast_dir)

    def backtest_month(month: date) -> None:
        model_path = f"{output_dir}/models/{month}"
        train_rate_model(filter_known_before(examples, month), model_path)
        test_df = _filter_from_date(examples, month).filter(
            F.col("report_date") <= F.last_day(F.lit(month))
        )
        write_parquet(
            _predict_trust_rates(test_df, model_path),
            f"{forecast_dir}/month_start={month}",
        )

    run_concurrently(spark, [partial(backtest_month, month) for month in train_counts])

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col("actual_rate")))

    errors_df = (
        spark.read.schema(_FORECAST_SCHEMA)
        .parquet(forecast_dir)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("test_examples"),
            mean_absolute_error("current_rate").alias("baseline_mae"),
            mean_absolute_error("predicted_rate").alias("model_mae"),
        )
    )
    train_counts_df = literal_table(
        spark, train_counts.items(), "month_start date, train_examples bigint"
    )
    return train_counts_df.join(errors_df, "month_start").orderBy("month_start")


def _count_training_examples_by_month(examples: DataFrame) -> dict[date, int]:
    """Return the training set size for each month that has both training and test examples."""
    counts = (
        examples.groupBy(
            *[F.trunc(column, "month").alias(column) for column in _DATE_COLUMNS]
        )
        .agg(F.count("*").alias("examples"))
        .collect()
    )
    train_counts = {
        month: sum(row.examples for row in counts if row.target_date < month)
        for month in sorted({row.report_date for row in counts})
    }
    return {month: count for month, count in train_counts.items() if count}


def _exceeds_alert_rate() -> Column:
    return F.col("actual_rate") > ALERT_RATE


def _alert_features() -> list[Column]:
    return [F.col("level") - ALERT_RATE, *map(F.col, FEATURES)]


def _filter_from_date(examples: DataFrame, start_date: date) -> DataFrame:
    return examples.filter(F.col("report_date") >= F.lit(start_date))


def _predict_trust_rates(examples: DataFrame, model_path: str) -> DataFrame:
    return predict_rates(examples, model_path).select(
        "org_key", *_DATE_COLUMNS, *_RATE_COLUMNS, "predicted_rate"
    )


def _build_training_data(
    training: DataFrame,
    features: list[Column],
    label: Column,
    prior_labels: list[float],
) -> DataFrame:
    """Build training data, adding a zero-feature row per prior label so any history can be fit."""
    zero_features = F.array_repeat(F.lit(0.0), len(features))
    priors = records(
        {"features": zero_features, "label": prior} for prior in prior_labels
    )
    return (
        training.select(
            F.array(*features).alias("features"), label.cast("double").alias("label")
        )
        .unionByName(
            training.sparkSession.range(1, numPartitions=1).select(F.inline(priors))
        )
        .withColumn("features", array_to_vector(F.col("features")))
    )
