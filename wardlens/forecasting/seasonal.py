"""Daily demand forecasts for next winter, using an additive model per trust and demand type.

    beds = year-over-year trend + seasonality + weekday + holiday + weather and search anomalies

The anomaly term prevents a past cold snap or flu search spike from being learned as seasonality.
The forecast assumes a normal winter and omits this term.
"""

import sys
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import join_by_date
from wardlens.operators.series import calendar_window
from wardlens.sources.tables import Tables
from wardlens.views.context import daily_city_weather, with_trust_cities, with_city_days
from wardlens.views.days import trust_days
from wardlens.views.search import FLU_KEYWORD, compute_daily_interest

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEMAND_COLUMNS = {
    "general": "ga_beds_occupied",
    "critical_care": "cc_beds_occupied",
    "flu": "flu_beds_occupied",
}

# The (month, day) pairs in each holiday period.
HOLIDAYS = {"christmas": [(12, 24), (12, 25), (12, 26)], "new_year": [(12, 31), (1, 1)]}

INACTIVE_AFTER_DAYS = 28

# A day of the year counts as observed if a report from any year falls within this many days of it.
_SEASON_TOLERANCE_DAYS = 2
_DAYS_PER_YEAR = 365.2425

# Ridge penalties, in days of observations: an effect observed on that many days shrinks by half.
# The trend penalty halves the difference between two winters of about sixty days each.
_PENALTIES = {
    "level": 0.0,
    "growth": 30.0,
    "seasonal_effect": 2.0,
    "weekday_effect": 2.0,
    "holiday_effect": 2.0,
    "anomalies": 10.0,
}
_EFFECTS = ["seasonal_effect", "weekday_effect", "holiday_effect"]
_ANOMALIES = ["unusual_warmth", "unusual_searches"]

# Seasonality is a sum of overlapping Gaussian basis functions, two weeks apart. It decays to zero
# outside the observed weeks, where a polynomial or Fourier basis would be unconstrained.
_NUM_SEASONAL_BASIS_FUNCTIONS = 26

# Half-width of an 80% prediction interval, in standard deviations.
_BAND_Z_SCORE = 1.2816

_COMPONENTS = ["trend", *_EFFECTS]
_FIT_SCHEMA = f"""
    org_key bigint, demand string, deviation double, last_day bigint, is_observed array<boolean>,
    {", ".join(f"{component} array<double>" for component in _COMPONENTS)}
"""


def get_next_winter_range(last_report_date: date) -> tuple[date, date]:
    """Return the start and end dates of the first winter (Dec-Feb) starting after a date."""
    year = last_report_date.year + (last_report_date.month == 12)
    return date(year, 12, 1), date(year + 1, 3, 1) - timedelta(days=1)


def forecast_winter_demand(
    tables: Tables, period: tuple[date, date] | None = None
) -> DataFrame:
    """Forecast each trust's daily demand, with its components and an 80% prediction interval.

    ``period`` defaults to the winter after the latest report. History is grouped by ``trust_code``
    across all of a trust's keys, and the forecast uses the most recently reported ``org_key``. Each
    group has one row per reported day. Negative counts are treated as errors and ignored.

    ``is_retired`` flags trusts with no valid count in the last four weeks of data; exclude them
    from totals. ``is_observed_season`` is false at times of year the trust has never reported,
    where the seasonal effect decays to zero and the interval is unreliable.
    """
    last_report_date = (
        tables["fact_daily"].agg(F.max("report_date")).first()[0] or date.today()
    )
    start_date, end_date = period or get_next_winter_range(last_report_date)

    daily_df = trust_days(with_trust_cities(tables))
    daily_df = with_city_days(
        daily_df, tables, _compute_temperature_anomalies(tables["weather"])
    )
    daily_df = join_by_date(
        daily_df, _compute_search_anomalies(tables["trends"]), "report_date"
    )
    history_df = (
        daily_df.filter(F.greatest(*DEMAND_COLUMNS.values()) >= 0)
        .groupBy("trust_code", F.unix_date("report_date").alias("day"))
        .agg(
            F.max("org_key").alias("org_key"),
            *[F.max(column).alias(column) for column in DEMAND_COLUMNS.values()],
            *[
                F.zeroifnull(F.max_by(column, "org_key")).alias(column)
                for column in _ANOMALIES
            ],
        )
    )
    forecast_dates = np.arange(np.datetime64(start_date), np.datetime64(end_date) + 1)
    fits_df = history_df.groupBy("trust_code").applyInArrow(
        lambda history: _forecast_trust(history.sort_by("day"), forecast_dates),
        _FIT_SCHEMA,
    )
    days_since_report = F.unix_date(F.lit(last_report_date)) - F.col("last_day")
    components_df = (
        fits_df.join(tables["dim_org"], "org_key")
        .select(
            "*", F.posexplode(F.arrays_zip(*_COMPONENTS)).alias("days_ahead", "parts")
        )
        .withColumns(
            {component: F.col("parts")[component] for component in _COMPONENTS}
        )
    )

    predicted_beds = sum(map(F.col, _EFFECTS), F.col("trend"))
    margin = F.col("deviation") * _BAND_Z_SCORE
    return components_df.select(
        "org_key",
        "trust_code",
        "region_name",
        "demand",
        F.date_add(F.lit(start_date), "days_ahead").alias("forecast_date"),
        "trend",
        *_EFFECTS,
        F.greatest(predicted_beds - margin, F.lit(0.0)).alias("lower_beds"),
        F.greatest(predicted_beds, F.lit(0.0)).alias("predicted_beds"),
        F.greatest(predicted_beds + margin, F.lit(0.0)).alias("upper_beds"),
        (days_since_report >= INACTIVE_AFTER_DAYS).alias("is_retired"),
        F.get("is_observed", "days_ahead").alias("is_observed_season"),
    )


def _compute_temperature_anomalies(weather: DataFrame) -> DataFrame:
    """Return the mean temperature three to five days earlier minus the city's monthly mean."""
    lagged_temp = F.avg("temp_mean").over(
        calendar_window(["city"], "obs_date").rangeBetween(-5, -3)
    )
    baseline = F.avg("temp_mean").over(Window.partitionBy("city", F.month("obs_date")))
    return daily_city_weather(weather).select(
        "city", "obs_date", (lagged_temp - baseline).alias("unusual_warmth")
    )


def _compute_search_anomalies(trends: DataFrame) -> DataFrame:
    """Return flu search interest a week earlier minus its week-of-year mean, in units of 10."""
    baseline = F.avg("interest").over(Window.partitionBy(F.weekofyear("report_date")))
    return compute_daily_interest(trends, {"interest": FLU_KEYWORD}, delay=7).select(
        "report_date", ((F.col("interest") - baseline) / 10).alias("unusual_searches")
    )


def _forecast_trust(history: pa.Table, forecast_dates: np.ndarray) -> pa.Table:
    """Forecast one trust, returning a row per reported demand type with daily component arrays."""
    dates = np.concatenate(
        [history["day"].to_numpy().astype("datetime64[D]"), forecast_dates]
    )
    anomalies = np.column_stack([history[anomaly].to_numpy() for anomaly in _ANOMALIES])
    terms = {
        **_build_calendar_features(dates),
        "anomalies": np.pad(anomalies, [(0, len(forecast_dates)), (0, 0)]),
    }
    widths = [columns.shape[1] for columns in terms.values()]
    column_terms = np.repeat(list(terms), widths)
    penalties = np.diag(np.repeat([_PENALTIES[term] for term in terms], widths))
    x_history, x_forecast = np.split(
        np.hstack(list(terms.values())), [history.num_rows]
    )

    forecasts = []
    for demand_type, column in DEMAND_COLUMNS.items():
        bed_counts = history[column].to_numpy()
        x_train = x_history[bed_counts >= 0]
        y_train = bed_counts[bed_counts >= 0]
        if not y_train.size:
            continue
        weights = np.linalg.solve(x_train.T @ x_train + penalties, x_train.T @ y_train)
        components = {
            term: x_forecast @ (weights * (column_terms == term)) for term in terms
        }
        forecasts.append(
            {
                "org_key": history["org_key"][-1].as_py(),
                "last_day": history["day"][-1].as_py(),
                "is_observed": _is_in_observed_season(
                    forecast_dates, dates[: history.num_rows][bed_counts >= 0]
                ),
                "demand": demand_type,
                # The timing and size of the peak vary between winters, so the interval uses the
                # standard deviation of the full history rather than that of the residuals.
                "deviation": y_train.std(),
                "trend": components["level"] + components["growth"],
                **{effect: components[effect] for effect in _EFFECTS},
            }
        )
    return pa.Table.from_pylist(forecasts)


def _is_in_observed_season(
    forecast_dates: np.ndarray, report_dates: np.ndarray
) -> np.ndarray:
    years_apart = (forecast_dates[:, None] - report_dates).astype(int) / _DAYS_PER_YEAR
    days_apart = np.abs(years_apart - years_apart.round()) * _DAYS_PER_YEAR
    return days_apart.min(axis=1) <= _SEASON_TOLERANCE_DAYS


def _build_calendar_features(dates: np.ndarray) -> dict[str, np.ndarray]:
    months = dates.astype("datetime64[M]")
    month_day = (months.astype(int) % 12 + 1) * 100 + (dates - months).astype(int) + 1
    winter_index = (months.astype(int) + 6) // 12
    basis_position = dates.astype(int) / _DAYS_PER_YEAR * _NUM_SEASONAL_BASIS_FUNCTIONS
    distance = (
        basis_position[:, None]
        - np.arange(_NUM_SEASONAL_BASIS_FUNCTIONS)
        + _NUM_SEASONAL_BASIS_FUNCTIONS / 2
    ) % _NUM_SEASONAL_BASIS_FUNCTIONS - _NUM_SEASONAL_BASIS_FUNCTIONS / 2
    holidays = [
        [month * 100 + day for month, day in days] for days in HOLIDAYS.values()
    ]
    return {
        "level": np.ones((len(dates), 1)),
        "growth": (winter_index - winter_index.min())[:, None],
        "seasonal_effect": np.exp(-(distance**2)),
        "weekday_effect": np.eye(7)[dates.astype(int) % 7],
        "holiday_effect": np.column_stack(
            [np.isin(month_day, days) for days in holidays]
        ),
    }
