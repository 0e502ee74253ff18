"""Tests for the reports, using hand-calculated expected values."""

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
from tests.compare import rows
from wardlens.reports import actions, regions, signals, system, trusts
from wardlens.views.context import with_regional_context
from wardlens.views.days import region_days, trust_days, get_valid_trust_days

ONE_TRUST_PER_REGION = [trust(key, region) for key, region in enumerate("ABCD")]


def make_single_trust_tables(spark, occupied_by_day, **extra_tables):
    reports = [
        row
        for offset, count in occupied_by_day.items()
        for row in beds(offset, 1, count)
    ]
    return tables(
        spark,
        fact_daily=reports,
        dim_org=[trust(1)],
        region_city=[region_city_row()],
        **extra_tables
    )


def make_single_day_tables(spark, occupied_by_region):
    reports = [
        row
        for key, count in enumerate(occupied_by_region)
        for row in beds(0, key, count)
    ]
    return tables(spark, fact_daily=reports, dim_org=ONE_TRUST_PER_REGION)


def test_zero_capacity_gives_zero_region_rate_and_null_system_rate(spark):
    inputs = tables(spark, fact_daily=beds(0, 1, 5, capacity=0), dim_org=[trust(1)])
    daily_df = with_regional_context(trust_days(inputs), inputs)

    assert rows(region_days(daily_df), "region_occupancy_rate") == [(0,)]
    assert rows(system.daily_overview(daily_df), "system_occupancy_rate") == [(None,)]


def test_weekly_pct_change_is_zero_when_previous_week_is_missing_or_zero(spark):
    weekly_df = system.weekly_change(
        region_days(
            trust_days(make_single_trust_tables(spark, {-1: 100, 0: 0, 70: 50}))
        )
    )
    assert rows(
        weekly_df, "year", "week_num", "wow_change_occupied", "wow_pct_change"
    ) == [
        (2023, 53, None, 0),
        (2024, 1, -100, -100),
        (2024, 11, 50, 0),
    ]


def test_weekly_ranking_uses_rank_for_pressure_and_dense_rank_for_days(spark):
    ranking_df = regions.weekly_ranking(
        region_days(trust_days(make_single_day_tables(spark, [90, 90, 50, None])))
    )
    assert rows(
        ranking_df, "region_name", "pressure_rank", "high_pressure_days_rank"
    ) == [
        ("A", 1, 1),
        ("B", 1, 1),
        ("C", 3, 2),
        ("D", 4, 2),
    ]


def test_headline_figures_break_ties_by_name_and_handle_empty_input(spark):
    figures_df = system.headline_figures(
        trust_days(make_single_day_tables(spark, [92, 96, 96, None]))
    )
    no_data_df = system.headline_figures(trust_days(tables(spark)))

    assert rows(figures_df) == [(0.71, 3, 2, approx(2 / 3), 0.96, "B", day(0))]
    assert rows(no_data_df) == [(None, 0, 0, None, None, None, None)]


def test_pressure_spell_ends_at_threshold_null_or_missing_day(spark):
    inputs = make_single_trust_tables(
        spark, {0: 90, 1: 96, 2: 96, 3: 85, 4: 86, 5: None, 6: 86, 8: 86}
    )
    spells_df = trusts.pressure_spells(get_valid_trust_days(inputs))
    assert rows(spells_df, "start_date", "spell_days", "peak_date") == [
        (day(0), 3, day(1)),
        *[(day(offset), 1, day(offset)) for offset in (4, 6, 8)],
    ]


def test_values_equal_to_threshold_raise_no_alert(spark):
    inputs = make_single_trust_tables(
        spark, {0: 92, 1: 96}, weather=[temperature(0, 5), temperature(1, 4.9)]
    )
    alerts_df = actions.regional_alerts(
        with_regional_context(region_days(trust_days(inputs)), inputs)
    )
    assert rows(alerts_df, "report_date", "alert", "threshold") == [
        (day(1), "cold_under_5", 5),
        (day(1), "occupancy_over_92", 0.92),
        (day(1), "occupancy_over_95", 0.95),
    ]


def test_transfer_plan_prioritizes_highest_occupancy_region(spark):
    plan_df = actions.transfer_plan(
        get_valid_trust_days(make_single_day_tables(spark, [99, 105, 85, 93]))
    )
    assert rows(plan_df, "region_name", "day_transfers", "moved_out", "moved_in") == [
        ("A", 12, 2, 0),
        ("B", 12, 10, 0),
        ("C", 12, 0, 10),
        ("D", 12, 0, 2),
    ]


def test_correlation_detects_lag_and_is_null_for_constant_series(spark):
    temperatures = [3, 9, 1, 7, 4, 8, 0, 5, 2, 6]
    demand = [
        report(d + 2, 1, "cc_adult_beds_occupied", 40 - 2 * t)
        for d, t in enumerate(temperatures)
    ]
    inputs = tables(
        spark,
        fact_daily=demand + [report(d, 1, "flu_beds_occupied", d) for d in range(2, 7)],
        dim_org=[trust(1)],
        region_city=[region_city_row()],
        weather=[temperature(d, t) for d, t in enumerate(temperatures)],
        trends=[searches(0, 30)],
    )
    correlations_df = signals.correlation_by_lag(
        region_days(trust_days(inputs)), inputs, lags=[2, 40]
    )

    assert rows(
        correlations_df, "driver", "lag_days", "pairs", "correlation", "slope"
    ) == [
        ("search", 2, 5, None, None),
        ("search", 40, 0, None, None),
        ("temperature", 2, 10, approx(-1), approx(-2)),
        ("temperature", 40, 0, None, None),
    ]
