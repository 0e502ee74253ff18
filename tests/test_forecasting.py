"""Evaluate forecasts on a held-out winter and check that models recover known synthetic effects."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import (
    beds,
    day,
    region_city_row,
    report,
    searches,
    tables,
    temperature,
    trust,
)
from tests.compare import assert_same_rows, rows, run_sql
from wardlens.crosscheck import statement
from wardlens.forecasting import features, queries, regressions, seasonal, week_ahead
from wardlens.forecasting.cold_effect import estimate_cold_weather_effect
from wardlens.sources.tables import TableFolder
from wardlens.views.days import region_days, trust_days

TRAIN_CUTOFF = week_ahead.DEFAULT_TRAIN_BEFORE


def held_out(query_name, data_dir, columns="*"):
    sql = f"SELECT {columns} FROM ({statement(query_name)}) WHERE report_date >= DATE '{TRAIN_CUTOFF}'"
    return run_sql(sql, data_dir)


def mean_absolute_error(forecasts, column):
    return (forecasts[column] - forecasts.actual_rate).abs().mean()


def test_trust_forecast_beats_persistence_baseline(spark, awkward_dir, tmp_path):
    forecasts_df = queries.forecast_trust_occupancy(spark, awkward_dir, str(tmp_path))
    scored = forecasts_df.toPandas()
    saved_df = spark.read.parquet(f"{tmp_path}/forecasts.parquet")

    assert_same_rows(
        forecasts_df.drop("predicted_rate"),
        held_out("week_ahead_outcomes", awkward_dir),
    )
    assert np.isfinite(scored.predicted_rate).all()
    assert mean_absolute_error(scored, "predicted_rate") < 0.9 * mean_absolute_error(
        scored, "current_rate"
    )
    assert not saved_df.where(F.col("target_date") > scored.target_date.max()).isEmpty()
    assert (tmp_path / "model" / "data").exists()


def test_alert_probabilities_meet_auc_and_brier_thresholds(
    spark, awkward_dir, tmp_path
):
    result_df = queries.predict_pressure_alerts(spark, awkward_dir, str(tmp_path))
    columns = "org_key, report_date, target_date, actual_rate > 0.92 AS actual_high"
    scores = result_df.toPandas()
    n_pos = scores.actual_high.sum()
    n_neg = (~scores.actual_high).sum()
    rank_sum = scores.probability.rank()[scores.actual_high].sum()

    expected = held_out("week_ahead_outcomes", awkward_dir, columns)
    assert_same_rows(result_df.drop("probability", "alert"), expected)
    assert (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) > 0.85
    assert (
        (scores.probability - scores.actual_high) ** 2
    ).mean() < 0.7 * scores.actual_high.var()
    assert scores.alert.equals(scores.probability >= 0.5)
    saved_alerts_df = spark.read.parquet(f"{tmp_path}/alerts.parquet")
    assert_same_rows(
        saved_alerts_df.dropna(subset="actual_high"), result_df.where("alert")
    )


def test_regional_prediction_interval_covers_most_outcomes(spark, awkward_dir):
    result_df = queries.forecast_regional_bands(spark, awkward_dir)
    bands = result_df.toPandas()
    expected = held_out("regional_week_ahead_outcomes", awkward_dir)

    assert_same_rows(result_df.select(expected.column_names), expected)
    assert bands.predicted_rate.between(bands.lower_rate, bands.upper_rate).all()
    assert (
        0.65
        < bands.actual_rate.between(bands.lower_rate, bands.upper_rate).mean()
        < 0.95
    )
    assert mean_absolute_error(bands, "predicted_rate") < 1.1 * mean_absolute_error(
        bands, "current_rate"
    )


def test_backtest_trains_on_past_data_and_saves_forecasts(spark, awkward_dir, tmp_path):
    result_df = queries.backtest_occupancy_forecast(spark, awkward_dir, str(tmp_path))
    expected = run_sql(statement("monthly_baseline_errors"), awkward_dir)
    metrics = result_df.toPandas()
    saved_by_month = (
        spark.read.parquet(f"{tmp_path}/forecasts").toPandas().groupby("month_start")
    )

    assert_same_rows(result_df.drop("model_mae"), expected)
    assert list(metrics.model_mae) == approx(
        [mean_absolute_error(m, "predicted_rate") for _, m in saved_by_month]
    )
    assert (
        (metrics.model_mae - metrics.baseline_mae) * metrics.test_examples
    ).sum() < 0


def test_forecasts_next_week_before_actuals_are_available(spark, sample_dir, tmp_path):
    all_tables = TableFolder(spark, sample_dir)
    as_of_date = date(2025, 1, 19)
    history_df = all_tables["fact_daily"].where(F.col("report_date") <= as_of_date)
    examples_df = features.build_trust_examples(
        {**all_tables, "fact_daily": history_df}
    )

    forecast = week_ahead.forecast_coming_days(examples_df, str(tmp_path)).toPandas()
    scored = forecast.merge(held_out("week_ahead_outcomes", sample_dir).to_pandas())

    assert set(forecast.groupby("org_key").target_date.nunique()) == {7}
    assert {(target - as_of_date).days for target in forecast.target_date} == set(
        range(1, 8)
    )
    assert mean_absolute_error(scored, "predicted_rate") < mean_absolute_error(
        scored, "current_rate"
    )
    assert (scored.alert == (scored.actual_rate > 0.92)).mean() > 0.8


def test_every_active_trust_has_seven_day_forecast(spark, tmp_path):
    days_by_trust = {1: range(41), 2: [30, 35, 38], 3: [20], 4: [2]}
    reports = [
        row
        for key, days in days_by_trust.items()
        for d in days
        for row in beds(d, key, 80)
    ]
    inputs = tables(
        spark, fact_daily=reports, dim_org=[trust(key) for key in days_by_trust]
    )
    forecast_df = week_ahead.forecast_coming_days(
        features.build_trust_examples(inputs), str(tmp_path)
    )

    report_ages = {1: [7] * 7, 2: [3, 7, 5, 6, 7, 8, 9], 3: range(21, 28)}
    assert rows(
        forecast_df, "org_key", "target_date", "report_age_days", "predicted_rate"
    ) == [
        (key, day(41 + offset), age, approx(0.8))
        for key in report_ages
        for offset, age in enumerate(report_ages[key])
    ]


def test_max_rate_is_configurable(spark):
    inputs = tables(
        spark, fact_daily=[*beds(0, 1, 100), *beds(7, 1, 400)], dim_org=[trust(1)]
    )
    for options, expected_change in (({}, 0.5), ({"max_rate": 10}, 3)):
        examples_df = week_ahead.filter_with_outcome(
            features.build_trust_examples(inputs, **options)
        )
        assert rows(examples_df, "actual_rate", "actual_change") == [
            (4, expected_change)
        ]


def test_features_do_not_leak_future_data(spark, small_dir):
    all_tables = TableFolder(spark, small_dir)
    as_of_date = date(2024, 12, 18)
    as_of_tables = {
        **{name: all_tables[name] for name in ("dim_org", "region_city")},
        "fact_daily": all_tables["fact_daily"].where(
            F.col("report_date") <= as_of_date
        ),
        "weather": all_tables["weather"].where(F.col("obs_date") <= as_of_date),
        "trends": all_tables["trends"].where(F.date_add("week_start", 6) <= as_of_date),
    }
    columns = ["org_key", "report_date", "usual_movement", *features.FEATURES]

    assert_same_rows(
        features.build_trust_examples(all_tables)
        .where(F.col("report_date") <= as_of_date)
        .select(columns),
        features.build_trust_examples(as_of_tables).select(columns),
    )


def test_falls_back_to_persistence_without_training_examples(spark, tmp_path):
    reports = [*beds(0, 1, 80), *beds(1, 1, 70), *beds(7, 1, 500)]
    inputs = tables(spark, fact_daily=reports, dim_org=[trust(1)])
    examples_df = features.build_trust_examples(inputs)

    rates_df = week_ahead.forecast_rates(examples_df, f"{tmp_path}/rates", day(0))
    alerts_df = week_ahead.forecast_alerts(examples_df, f"{tmp_path}/alerts", day(0))
    bands_df = week_ahead.forecast_bands(
        features.build_region_examples(inputs), f"{tmp_path}/bands", day(0)
    )

    assert rows(rates_df, "current_rate", "predicted_rate") == [
        (0.7, 0.7),
        (0.8, 0.8),
        (5, 5),
    ]
    assert set(rows(alerts_df, "probability")) == {(0.5,)}
    assert (
        bands_df.where(
            "lower_rate < current_rate AND current_rate < upper_rate"
        ).count()
        == 3
    )


def test_flu_model_recovers_exact_coefficients_only_when_identifiable(spark):
    volumes = {d: 10 + 15 * (d // 7) for d in range(21)}
    temps_by_region = {
        "varied": {d: d * 7 % 11 for d in range(21)},
        "too short": {d: d * 7 % 11 for d in range(9)},
        "constant": dict.fromkeys(volumes, 3.3),
        "collinear": {d: 0.1 * volume for d, volume in volumes.items()},
    }
    observations = [
        (k, name, d, t)
        for k, name in enumerate(temps_by_region)
        for d, t in temps_by_region[name].items()
    ]
    inputs = tables(
        spark,
        fact_daily=[
            report(d + 7, key, "flu_beds_occupied", 50 + 2 * volumes[d] - 3 * t)
            for key, _, d, t in observations
        ],
        dim_org=[trust(key, name) for key, name in enumerate(temps_by_region)],
        region_city=[region_city_row(name, name) for name in temps_by_region],
        weather=[
            temperature(d, t, name)
            for _, name, d, t in observations
            for _ in range(1 + d % 3)
        ],
        trends=[searches(d, volumes[d]) for d in (0, 7, 14)],
    )

    assert rows(
        regressions.fit_flu_regressions(region_days(trust_days(inputs)), inputs)
    ) == [
        ("collinear", 21, None, None, None, None),
        ("constant", 21, None, None, None, None),
        ("too short", 9, None, None, None, None),
        ("varied", 21, approx(50), approx(2), approx(-3), approx(0, abs=1e-9)),
    ]


def fit_cold_effect(spark, temperatures, patients_by_trust):
    inputs = tables(
        spark,
        fact_daily=[
            report(d + 3, key, "cc_adult_beds_occupied", float(patients))
            for key, series in enumerate(patients_by_trust)
            for d, patients in enumerate(series)
        ],
        dim_org=[trust(key) for key in range(len(patients_by_trust))],
        region_city=[region_city_row()],
        weather=[temperature(d, float(t)) for d, t in enumerate(temperatures)],
    )
    return estimate_cold_weather_effect(trust_days(inputs), inputs, lags=[3]).first()


def test_cold_effect_matches_poisson_fit_with_trust_fixed_effects(spark):
    rng = np.random.default_rng(2)
    temperatures = rng.normal(5, 4, size=30)
    series = [
        rng.poisson(baseline * np.exp(-0.03 * temperatures[:days]))
        for baseline, days in [(3, 30), (20, 12), (90, 25)]
    ]

    patients = np.concatenate(series)
    design = np.array(
        [
            [*np.eye(3)[k], t]
            for k, s in enumerate(series)
            for t in temperatures[: len(s)]
        ]
    )
    weights = np.array([*(np.log(s.mean()) for s in series), 0.0])
    for _ in range(30):
        mean = np.exp(design @ weights)
        weights += np.linalg.solve(
            design.T * mean @ design, design.T @ (patients - mean)
        )

    fit = fit_cold_effect(spark, temperatures, [*series, [0, 0, -4]])
    assert (fit.examples, fit.trusts, fit.temp_coef) == (
        67,
        3,
        approx(weights[-1], abs=1e-10),
    )
    assert fit.pct_rise_per_5c_drop == approx(100 * math.expm1(-5 * weights[-1]))


@pytest.mark.parametrize(
    "degrees, patients, coefficient",
    [
        ([0, 0.5], [1e6, 1], approx(-2 * math.log(1e6))),
        ([0, 4], [5, 5], 0),
        ([2, 2], [5, 9], None),
        ([0, 4, 8], [5, 0, 0], None),
        ([0, 4], [0, 0], None),
    ],
)
def test_cold_effect_edge_cases(spark, degrees, patients, coefficient):
    assert fit_cold_effect(spark, degrees, [patients]).temp_coef == coefficient


def test_trend_projection_uses_only_last_five_weeks(spark):
    reports = [*beds(5, 1, 10), *beds(39, 1, 89), *beds(40, 1, 90), *beds(40, 2, 99)]
    reports += [*beds(6, 3, 95), *beds(30, 3, 95)]
    inputs = tables(spark, fact_daily=reports, dim_org=[trust(1), trust(2), trust(3)])

    assert rows(
        regressions.forecast_breaches(inputs), "org_key", "projected_rate", "outlook"
    ) == [
        (1, approx(1.04), "breach_expected"),
        (3, approx(0.95), "below"),
    ]


def test_seasonal_model_recovers_synthetic_effects(spark):
    def simulate_occupied_beds(offset):
        report_date = day(offset)
        is_christmas = (report_date.month, report_date.day) in seasonal.HOLIDAYS[
            "christmas"
        ]
        return (
            400
            + 20 * (offset > 180)
            - 30 * (report_date.weekday() == 5)
            - 60 * is_christmas
        )

    offsets = [*range(-35, 28), *range(329, 392)]
    reports = [
        report(offset, 1, "beds_occupied", simulate_occupied_beds(offset))
        for offset in offsets
    ]
    reports += [
        report(0, 2, "flu_beds_occupied", 4),
        report(1, 2, "flu_beds_occupied", -9),
    ]
    reports += [report(0, 3, "beds_occupied", None)]
    inputs = tables(
        spark, fact_daily=reports, dim_org=[trust(1), trust(2, None), trust(3)]
    )

    forecast = (
        seasonal.forecast_winter_demand(inputs).toPandas().set_index("forecast_date")
    )
    general_beds = forecast[forecast.demand == "general"].predicted_beds

    assert forecast.groupby(["org_key", "demand"]).size().to_dict() == {
        (1, "general"): 90,
        (2, "flu"): 90,
    }
    assert list(forecast[forecast.demand == "flu"].predicted_beds) == approx([4] * 90)
    assert general_beds[date(2026, 1, 14)] == approx(425, abs=5)
    assert general_beds[date(2026, 1, 17)] - general_beds[date(2026, 1, 16)] == approx(
        -30, abs=5
    )
    assert general_beds[date(2025, 12, 25)] - general_beds[date(2025, 12, 18)] < -40


def test_renamed_trust_has_one_forecast_and_retired_trusts_are_flagged(spark):
    histories = {
        1: (range(-35, 28), 100),
        2: (range(329, 392), 200),
        3: (range(-35, 28), 50),
    }
    reports = [
        report(d, key, "beds_occupied", n)
        for key, (days, n) in histories.items()
        for d in days
    ]
    inputs = tables(
        spark, fact_daily=reports, dim_org=[trust(1), trust(2, code="T1"), trust(3)]
    )
    forecast = seasonal.forecast_winter_demand(inputs).toPandas()

    assert forecast.groupby(
        ["trust_code", "org_key", "is_retired"]
    ).size().to_dict() == {
        ("T1", 2, False): 90,
        ("T3", 3, True): 90,
    }
    assert (
        forecast[forecast.org_key == 2].trend.min() > 210
    ), "the first winter gives the trend"
    in_season_dates = forecast[forecast.is_observed_season].forecast_date
    assert in_season_dates.min() == date(2025, 12, 1)
    assert date(2026, 1, 26) <= in_season_dates.max() < date(2026, 2, 1)


def test_seasonal_forecast_beats_previous_winter_mean(spark, sample_dir):
    inputs = TableFolder(spark, sample_dir)
    train_tables = {
        **inputs,
        "fact_daily": inputs["fact_daily"].where(F.col("report_date") < TRAIN_CUTOFF),
    }
    forecast = seasonal.forecast_winter_demand(train_tables).toPandas()

    demand_cols = [
        F.col(column).alias(demand)
        for demand, column in seasonal.DEMAND_COLUMNS.items()
    ]
    actual = trust_days(inputs).unpivot(
        ["org_key", "report_date"], demand_cols, "demand", "beds"
    )
    actual = (
        actual.where("beds >= 0")
        .toPandas()
        .rename(columns={"report_date": "forecast_date"})
    )
    means = (
        actual[actual.forecast_date < TRAIN_CUTOFF]
        .groupby(["org_key", "demand"])
        .beds.mean()
    )
    scored = forecast.merge(actual).join(
        means.rename("last_mean"), on=["org_key", "demand"]
    )

    errors = scored[["predicted_beds", "last_mean"]].sub(scored.beds, axis=0).abs()
    assert errors.predicted_beds.mean() < errors.last_mean.mean()
    assert 0.6 < scored.beds.between(scored.lower_beds, scored.upper_beds).mean() < 0.95
