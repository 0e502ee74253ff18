"""Poisson regression of critical care demand on temperature, with per-trust fixed effects.

One dummy column per trust would be too large for a general-purpose solver. For a given temperature
coefficient the fixed effects have a closed-form solution, which leaves a concave profile
log-likelihood in that one coefficient. Newton's method maximises it in a few iterations, each of
which collects two sums per lag.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.rates import has_variation
from wardlens.sources.scratch import stage
from wardlens.sources.tables import Tables, literal_table
from wardlens.views.context import with_temperature

TEMPERATURE_DROP_C = 5

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100


@dataclass
class _BracketedNewtonSolver:
    """Newton solver for one coefficient. Falls back to bisection if a step leaves the bracket."""

    value: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    converged: bool = False

    def advance(self, gradient: float, curvature: float) -> None:
        if gradient > 0:
            self.low = self.value
        elif gradient < 0:
            self.high = self.value
        max_step = max(1.0, abs(self.value))
        step = gradient / max(curvature, abs(gradient) / max_step) if gradient else 0.0
        self.converged = abs(step) < _TOLERANCE * max_step
        if self.converged or self.low < self.value + step < self.high:
            self.value += step
        else:
            self.value = (self.low + self.high) / 2


def estimate_cold_weather_effect(
    trust_days_df: DataFrame, tables: Tables, lags: Sequence[int] = (3, 4, 5)
) -> DataFrame:
    """Estimate each lag's temperature coefficient and percentage demand rise for a 5°C drop.

    Both are null when the likelihood has no unique finite maximum.
    """
    series_df = stage(_build_trust_series(trust_days_df, tables, lags), "trust-series")
    # No finite maximum exists if all occupancy is on each trust's coldest days, or all on its warmest.
    has_finite_mle = F.bool_or("used_above_coldest") & F.bool_or("used_below_warmest")
    lag_stats = (
        series_df.groupBy("lag_days")
        .agg(F.sum("examples"), F.count("*"), has_finite_mle)
        .collect()
    )
    sample_sizes = {lag: (examples, trusts) for lag, examples, trusts, _ in lag_stats}
    coefficients = _maximise_likelihood(
        series_df, [lag for lag, *_, is_solvable in lag_stats if is_solvable]
    )

    estimates_df = literal_table(
        trust_days_df.sparkSession,
        [(lag, *sample_sizes.get(lag, (0, 0)), coefficients.get(lag)) for lag in lags],
        "lag_days int, examples bigint, trusts bigint, temp_coef double",
    )
    return estimates_df.withColumn(
        "pct_rise_per_5c_drop", F.expm1(F.col("temp_coef") * -TEMPERATURE_DROP_C) * 100
    )


def _build_trust_series(
    trust_days_df: DataFrame, tables: Tables, lags: Sequence[int]
) -> DataFrame:
    """Aggregate to one row per lag and trust so solver iterations avoid shuffling daily rows.

    ``offsets`` holds each day's temperature, centred on the trust's occupancy-weighted mean.
    """
    lagged_df = (
        trust_days_df.filter(F.col("cc_beds_occupied") >= 0)
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .withColumn("signal_date", F.date_sub("report_date", "lag_days"))
    )
    beds = F.col("cc_beds_occupied")
    temp = F.col("temp")
    temp_when_occupied = F.when(beds > 0, temp)
    return (
        with_temperature(lagged_df, tables, "temp", on="signal_date")
        .filter(temp.isNotNull())
        .groupBy("lag_days", "org_key")
        .agg(
            F.count("*").alias("examples"),
            F.sum(beds).alias("patients"),
            F.try_divide(F.sum(beds * temp), F.sum(beds)).alias("patient_temp"),
            F.collect_list(temp).alias("temps"),
            has_variation(F.min(temp), F.max(temp_when_occupied)).alias(
                "used_above_coldest"
            ),
            has_variation(F.min(temp_when_occupied), F.max(temp)).alias(
                "used_below_warmest"
            ),
        )
        .filter(F.col("patients") > 0)
        .withColumn(
            "offsets", F.transform("temps", lambda value: value - F.col("patient_temp"))
        )
        .drop("temps", "patient_temp")
    )


def _maximise_likelihood(series_df: DataFrame, lags: Sequence[int]) -> dict[int, float]:
    solvers = {lag: _BracketedNewtonSolver() for lag in lags}
    for _ in range(_MAX_ITERATIONS):
        unconverged = {
            lag: solver.value for lag, solver in solvers.items() if not solver.converged
        }
        if not unconverged:
            return {lag: solver.value for lag, solver in solvers.items()}
        for lag, gradient, curvature in _compute_derivatives(
            series_df, unconverged
        ).collect():
            solvers[lag].advance(gradient, curvature)
    raise ArithmeticError(
        f"The temperature coefficient didn't settle in {_MAX_ITERATIONS} passes"
    )


def _compute_derivatives(
    series_df: DataFrame, coefficients: Mapping[int, float]
) -> DataFrame:
    """Compute the log-likelihood gradient and negative second derivative at each lag's coefficient."""
    coefficient_by_lag = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    )
    coefficient = F.col("coefficient")
    # Subtract each trust's maximum exponent before calling exp() to avoid overflow.
    max_exponent = F.greatest(
        coefficient * F.array_min("offsets"), coefficient * F.array_max("offsets")
    )

    def compute_moment(power: int) -> Column:
        def add_term(acc: Column, offset: Column) -> Column:
            return acc + F.exp(coefficient * offset - F.col("largest")) * offset**power

        return F.aggregate("offsets", F.lit(0.0), add_term).alias(f"moment_{power}")

    mean = F.col("moment_1") / F.col("moment_0")
    variance = F.col("moment_2") / F.col("moment_0") - mean**2
    return (
        series_df.filter(F.col("lag_days").isin(*coefficients))
        .withColumn("coefficient", coefficient_by_lag[F.col("lag_days")])
        .withColumn("largest", max_exponent)
        .select("lag_days", "patients", *map(compute_moment, range(3)))
        .groupBy("lag_days")
        .agg(-F.sum(F.col("patients") * mean), F.sum(F.col("patients") * variance))
    )
