"""Tests for the named queries on small inputs with hand-calculated expected results."""

from datetime import date

import pytest
from pytest import approx

from tests.builders import (
    at,
    beds,
    day,
    landed_file_row,
    region_city_row,
    report,
    save_tables,
    searches,
    temperature,
    trust,
)
from tests.compare import rows
from wardlens.catalog import get_all_queries
from wardlens.reports.scenarios import Interventions
from wardlens.thresholds import Thresholds


@pytest.fixture
def query(spark, tmp_path_factory):
    def run_query(name, options=None, **tables):
        data_dir = save_tables(
            tmp_path_factory.mktemp("tables"), **{"dim_org": [trust(1)], **tables}
        )
        return get_all_queries()[name](spark, data_dir, **(options or {}))

    return run_query


def flu(offset, org_key, count):
    return report(offset, org_key, "flu_beds_occupied", count)


def make_date_rows(offsets):
    return [{"cal_date": day(offset)} for offset in offsets]


def test_trust_vs_region_classifies_null_average_as_normal(query):
    tables = {
        "fact_daily": [
            *beds(0, 1, 100),
            *beds(0, 2, 50),
            *beds(0, 3, 75),
            *beds(0, 4, None, 0),
        ]
        + [*beds(0, 5, None), *beds(0, 6, 99)],
        "dim_org": [
            *map(trust, (1, 2, 3)),
            trust(4, "South"),
            trust(5, "South"),
            trust(6, None),
        ],
    }
    columns = [
        "org_key",
        "regional_average",
        "variance_from_regional_avg",
        "performance_status",
    ]
    assert rows(query("trust_vs_region", **tables), *columns) == [
        (1, 0.75, 0.25, "Above Average (+5%)"),
        (2, 0.75, -0.25, "Below Average (-5%)"),
        (3, 0.75, 0, "Within Normal Range"),
        (4, None, None, "Within Normal Range"),
    ]
    high_tolerance_df = query(
        "trust_vs_region", {"thresholds": Thresholds(peer_tolerance=0.25)}, **tables
    )
    assert set(rows(high_tolerance_df, "performance_status")) == {
        ("Within Normal Range",)
    }


def test_early_warning_requires_search_growth_above_20_percent(query):
    tables = {
        "fact_daily": [flu(offset, 1, 3) for offset in range(22)],
        "dim_date": make_date_rows(range(22)),
        "trends": [searches(0, 50), searches(7, 60), searches(14, 73)],
    }
    assert rows(query("early_warning_signals", **tables))[-2:] == [
        (day(20), "North", 3, 73, 60, 50, "No Early Warning"),
        (day(21), "North", 3, None, 73, 60, "Trend Spike Detected 7 Days Prior"),
    ]
    low_threshold_df = query(
        "early_warning_signals", {"thresholds": Thresholds(search_spike=1.1)}, **tables
    )
    assert (
        rows(low_threshold_df, "early_warning_signal")
        == [("Trend Spike Detected 7 Days Prior",)] * 8
    )


def test_temperature_bands_include_lower_bound(query):
    impact_df = query(
        "temperature_impact",
        fact_daily=[
            report(offset, 1, "beds_occupied", 10 * offset) for offset in range(6)
        ],
        region_city=[region_city_row()],
        weather=[
            temperature(offset, degrees)
            for offset, degrees in enumerate([-0.1, 0, 4.9, 15])
        ],
    )
    assert rows(impact_df) == [
        ("0-5°C (Very Cold)", 2, None, None, 15),
        ("< 0°C (Freezing)", 1, None, None, 0),
        ("> 15°C (Warm)", 1, None, None, 30),
    ]


def test_risk_levels_require_mean_strictly_above_threshold(query):
    summary_df = query(
        "regional_risk_summary",
        fact_daily=[
            *beds(0, 1, 92),
            *beds(1, 1, 98),
            *beds(0, 2, 90),
            *beds(0, 3, None),
        ],
        dim_org=[trust(1, "A"), trust(2, "B"), trust(3, None)],
    )
    assert rows(summary_df) == [
        (None, None, 0, 1, 0, None),
        ("A", approx(0.95), 1, 2, 0.5, "High"),
        ("B", 0.9, 0, 1, 0, "Moderate"),
    ]


def test_seasonal_profile_aggregates_across_years_weighted_by_beds(query):
    monday = {
        "season": "Winter",
        "cal_month": 1,
        "weekday_name": "Monday",
        "is_weekend": False,
    }
    profile_df = query(
        "seasonal_occupancy_profile",
        fact_daily=[
            *beds(0, 1, 85),
            *beds(371, 1, 275, 300),
            *beds(7, 1, 5, 0),
            *beds(14, 1, 9),
        ],
        dim_date=[{"cal_date": day(offset), **monday} for offset in (0, 7, 371)],
    )
    assert rows(profile_df) == [("North", "Winter", 1, "Monday", False, 2, 0.9, 0.5)]


def test_infection_share_excludes_non_reporting_trusts(query):
    reports = [
        *beds(0, 1, 40),
        *beds(0, 2, 60),
        *beds(0, 3, 900),
        flu(0, 1, 10),
        flu(0, 2, 0),
    ]
    reports += [flu(0, 3, -1), report(0, 1, "rsv_beds_occupied", 50)]
    shares_df = query(
        "infection_bed_share", fact_daily=reports, dim_org=[*map(trust, (1, 2, 3))]
    )
    assert rows(shares_df) == [
        (day(0), "North", "flu", 2, 10, 100, 0.1),
        (day(0), "North", "rsv", 1, 50, 40, 1.25),
    ]


def test_year_on_year_joins_dates_exactly_364_days_apart(query):
    reports = [*beds(0, 1, 50), *beds(364, 1, 150, 200), *beds(365, 1, 99)]
    reports += [*beds(-1, 2, 10), *beds(364, 2, 10)]
    change_df = query(
        "year_on_year_occupancy", fact_daily=reports, dim_org=[trust(1), trust(2)]
    )
    assert rows(change_df) == [(day(364), "North", 1, 0.75, 0.5, 25, 200)]


def test_signal_hit_requires_search_spike_and_patient_increase(query):
    hit_rate_df = query(
        "signal_hit_rate",
        fact_daily=[
            flu(7, 1, 1),
            flu(14, 1, 5),
            flu(21, 1, 6),
            flu(28, 1, 6),
            flu(7, 2, 1),
        ],
        dim_org=[trust(1), trust(2, "South")],
        trends=[searches(0, 50), searches(7, 60), searches(14, 73), searches(21, 100)],
    )
    assert rows(hit_rate_df) == [("North", 3, 2, 1, 0.5), ("South", 0, 0, 0, None)]


def test_top_pressured_trusts_breaks_ties_by_lowest_key(query):
    occupied_by_org = {1: 70, 2: 70, 3: 80, 4: 90, 5: 95, 6: 99}
    top_trusts_df = query(
        "top_pressured_trusts",
        fact_daily=[
            row for key, count in occupied_by_org.items() for row in beds(0, key, count)
        ],
        dim_org=[*map(trust, occupied_by_org)],
    )
    assert rows(top_trusts_df, "place", "org_key") == [
        (1, 6),
        (2, 5),
        (3, 4),
        (4, 3),
        (5, 1),
    ]


def test_service_load_counts_distinct_days_and_returns_earliest_peak_date(query):
    readings = [(0, 4, 7), (0, 9, 7), (1, -3, 7), (2, 9, 7), (3, None, 7), (4, 99, 8)]
    service_load_df = query(
        "service_load_by_trust",
        fact_daily=[
            report(d, 1, "m", value, service_key=service)
            for d, value, service in readings
        ],
        dim_service=[
            {"service_key": 7, "service_name": "Flu", "service_category": "Infection"}
        ],
    )
    assert rows(service_load_df) == [
        (1, 7, "m", "T1", "North", "Flu", "Infection", 3, 5, 9, day(0))
    ]


def test_cold_snap_ends_at_five_degrees_or_missing_day(query):
    readings = [(0, 4), (1, -4), (1, 8), (2, 5), (3, 1), (5, 0)]
    cold_snaps_df = query(
        "cold_snap_planning",
        weather=[temperature(*reading) for reading in readings],
        region_city=[region_city_row(), region_city_row("South", "Nowhere")],
    )
    assert rows(cold_snaps_df) == [
        ("North", day(0), day(1), 2, 2, day(-5)),
        ("North", day(3), day(3), 1, 1, day(-2)),
        ("North", day(5), day(5), 1, 0, day(0)),
    ]


def test_smoothing_window_does_not_span_missing_week(query):
    weeks = [
        searches(0, 14),
        searches(7, 70),
        searches(7, 1),
        searches(21, None),
        searches(28, 5),
    ]
    smoothed = {
        row[1]: row[2:] for row in rows(query("smooth_weekly_signal", trends=weeks))
    }
    assert len(smoothed) == 28
    assert [smoothed[day(offset)] for offset in (0, 7, 13, 21, 28)] == [
        *[(14, 14, 1), (70, 22, 7), (70, 70, 7)],
        *[(None, None, 0), (5, 5, 1)],
    ]


def test_weather_record_counts_exclude_proxy_cities(query):
    counts_df = query(
        "weather_records_by_region",
        region_city=[
            {**region_city_row(), "other_cities": ["Norton", "Upton", "Dry"]},
            {**region_city_row("South"), "is_proxy": True},
        ],
        weather=[temperature(0, 1), temperature(0, None), temperature(0, 1, "Upton")],
    )
    assert rows(counts_df) == [("North", "Norton", 2), ("North", "Upton", 1)]


def test_wide_row_can_count_as_both_null_and_negative(query):
    reports = [*beds(0, 1, -1, None), *beds(1, 1, -2, -2), flu(0, 1, 3), flu(0, 1, 3)]
    reports += [*beds(2, 1, 5), report(2, 1, "beds_unavailable_non_covid", -1)]
    assert rows(query("check_nulls_negatives", fact_daily=reports)) == [
        ("fact_cc_adult", 0, 0, 0),
        ("fact_daily", 9, 1, 4),
        ("fact_flu_beds", 1, 1, 0),
        ("fact_ga_beds", 3, 1, 2),
    ]


def test_code_name_conflicts_are_case_sensitive_and_ignore_region_changes(query):
    trusts = [
        trust(1, name="alpha"),
        trust(2, code="T1", name="Alpha"),
        trust(3, name="Alpha"),
    ]
    trusts += [trust(4), trust(5, "South", "T4", "Trust 4")]
    assert rows(query("check_code_name_conflicts", dim_org=trusts)) == [
        ("Duplicate Codes for Name", "Alpha", 2, ["T1", "T3"]),
        ("Duplicate Names for Code", "T1", 2, ["Alpha", "alpha"]),
    ]


def test_key_uniqueness_compares_row_count_with_distinct_business_keys(query):
    services = [{"service_key": key, "service_category": "Beds"} for key in (1, 2)]
    trusts = [trust(1), trust(2, code="T1"), trust(3)]
    counts_df = query("check_key_uniqueness", dim_org=trusts, dim_service=services)
    assert rows(counts_df) == [("dim_org", 3, 2), ("dim_service", 2, 1)]


def test_nulls_by_region_counts_duplicates_and_omits_regions_without_nulls(query):
    values = [("A", None), (None, None), (None, None), ("B", 1), ("A", 1)]
    reports = [report(0, 9, "m", value, region_name=region) for region, value in values]
    assert query("nulls_by_region", fact_daily=reports).collect() == [
        ("Nulls by Region", None, 2),
        ("Nulls by Region", "A", 1),
    ]


def test_domain_values_are_numbered_in_code_point_order(query):
    counts_df = query(
        "domain_value_counts",
        fact_daily=[report(0, 1, metric, 1) for metric in ("é", "a", "B", "a")],
        dim_org=[trust(1), trust(2, None)],
        trends=[searches(0, None, "fever")],
    )
    assert rows(counts_df) == [
        ("keyword", "fever", 1, 1),
        *[("metric", "B", 1, 1), ("metric", "a", 2, 2), ("metric", "é", 1, 3)],
        ("region", "North", 1, 1),
    ]


def test_date_ranges_count_distinct_dates_not_span(query):
    reports = [*beds(0, 1, 1), *beds(9, 1, 1)]
    assert rows(
        query("date_range_alignment", fact_daily=reports, trends=[searches(6, 1)])
    ) == [
        ("fact_daily", day(0), day(9), 2),
        ("trends", day(6), day(6), 1),
        ("weather", None, None, 0),
    ]


def test_history_window_bounds_are_inclusive(query):
    weather = [temperature(offset, 1) for offset in (-1, 0, 730)]
    filtered_df = query("filter_history_window", weather=weather)
    assert rows(filtered_df, "obs_date") == [(day(0),), (date(2025, 12, 31),)]


def test_latest_fact_rows_limits_to_1000_with_deterministic_tiebreak(query):
    older_reports = [
        report(0, 2, "a", 9),
        report(0, 1, "b", 9),
        report(0, 1, "a", None),
    ]
    older_reports += [report(0, 1, "a", 1), report(0, 1, "a", 0, reported_at=at(5))]
    latest_df = query(
        "latest_fact_rows", fact_daily=[*older_reports, *[report(1, 3, "z", 1)] * 997]
    )
    assert latest_df.count() == 1000
    assert rows(latest_df)[:3] == [
        (day(0), "T1", "a", at(1), None),
        (day(0), "T1", "a", at(1), 1),
        (day(0), "T1", "a", at(5), 0),
    ]


def test_sheet_rows_are_classified_by_first_matching_rule(query):
    grid = {
        14: {5: "Label"},
        15: {1: "ENGLAND"},
        16: {4: "  england total", 5: "1"},
        17: {4: "No code", 5: "-"},
        18: {0: "x", 3: "T1", 4: "New England", 5: "1", 6: "n/a"},
    }
    cells = [
        {
            "file_name": "f",
            "sheet": "s",
            "row_idx": row,
            "col_idx": col,
            "cell_text": text,
        }
        for row, texts in grid.items()
        for col, text in texts.items()
    ]
    classified_df = query("classify_sheet_rows", sheet_cells=cells)
    assert rows(classified_df, "row_idx", "value_cells", "row_kind") == [
        *[(15, 0, "empty"), (16, 1, "total")],
        *[(17, 1, "unidentified"), (18, 2, "trust")],
    ]


def test_each_extracted_row_is_rejected_by_at_most_one_rule(query):
    raw_rows = [
        (None, " England", "?", "1"),
        (" ", "A", "?", "1"),
        ("T1", "A", "z", "1"),
    ]
    raw_rows += [
        ("T1", "A", "m", value) for value in ("+3", " 1e1 ", "1,234", "NaN", None)
    ]
    columns = ("trust_code", "trust_name", "metric", "raw_value")
    extract = [{"file_name": "f", **dict(zip(columns, row))} for row in raw_rows]
    reconciliation_df = query(
        "reconcile_bed_extract", bed_extract=extract, metric_map=[{"metric": "m"}]
    )
    assert rows(reconciliation_df) == [("f", 8, 1, 1, 1, 2, 3, 13, ["z"])]


def test_patient_flow_bands_require_occupancy_strictly_above_threshold(query):
    reports = [*beds(0, 1, 85), *beds(1, 1, 30, 300), *beds(2, 1, 96), *beds(3, 1, 95)]
    reports += [
        report(d, 1, "ae_diverts", count)
        for d, count in [(0, 0), (1, 6), (1, 2), (2, -1)]
    ]
    reports += [report(3, 1, "long_stay_7_days", 40)]
    assert rows(query("patient_flow_by_pressure", fact_daily=reports)) == [
        ("North", "ae_diverts", "up_to_85", 2, 1, 3, 1.5),
        ("North", "long_stay_7_days", "over_92", 1, 1, 40, 40),
    ]


def test_scenarios_apply_surge_before_discharge(query):
    tables = {
        "fact_daily": [*beds(6, 1, 90), flu(6, 1, 40), *beds(7, 1, 85), flu(7, 1, 40)],
        "region_city": [region_city_row()],
        "weather": [temperature(12, 0)],
        "trends": [searches(0, 50), searches(7, 61)],
    }
    assert rows(query("simulate_winter_scenarios", **tables)) == [
        ("North", "baseline", 2, 175, 0.875, 1, 0),
        ("North", "combined", 2, approx(170.04), approx(0.8502), 1, 0),
        ("North", "early_discharge", 2, approx(168.2), approx(0.841), 1, 0),
        ("North", "flu_surge", 2, 177, 0.885, 2, 1),
    ]
    custom_scenarios_df = query(
        "simulate_winter_scenarios", {"interventions": Interventions(1, 0.5)}, **tables
    )
    assert rows(custom_scenarios_df.filter("scenario = 'combined'"), "bed_days") == [
        (152.5,)
    ]


def test_custom_thresholds_change_flags_and_can_be_compared(query):
    tables = {
        "fact_daily": [*beds(0, 1, 88), *beds(1, 1, 90), *beds(2, 1, 94)],
        "region_city": [region_city_row()],
        "weather": [temperature(0, 7)],
    }
    threshold_options = {
        "thresholds": Thresholds(high_pressure=0.9, alert=0.89, cold_day=10)
    }
    features_df = query("capacity_features", threshold_options, **tables)
    assert rows(features_df, "is_high_pressure_event") == [(0,), (0,), (1,)]
    assert rows(
        query("executive_kpis", threshold_options, **tables), "trusts_above_92"
    ) == [(1,)]
    assert rows(
        query("threshold_alerts", threshold_options, **tables), "report_date", "alert"
    ) == [
        (day(0), "cold_under_10"),
        *[(day(offset), "occupancy_over_89") for offset in (1, 2)],
    ]

    comparison_options = {
        "tried": {
            "high_pressure": [0.85, 0.9],
            "search_spike": [2],
            "cold_day": [5, 10],
        }
    }
    assert rows(query("compare_alert_settings", comparison_options, **tables)) == [
        ("cold_day", 5, True, 3, 0, 0, 0),
        ("cold_day", 10, False, 3, 1, 1 / 3, 1),
        ("high_pressure", 0.85, True, 3, 3, 1, 0),
        ("high_pressure", 0.9, False, 3, 1, 1 / 3, -2),
        ("search_spike", 2, True, 0, 0, None, 0),
    ]


def test_search_history_is_rescaled_using_only_adjacent_snapshots(query):
    def make_snapshot(run_offset, volumes):
        lines = [f"{day(week)},{volume}" for week, volume in volumes.items()]
        return landed_file_row(
            str(run_offset),
            "search",
            "\n".join(["date,fever", *lines]),
            "fever",
            run_offset,
        )

    history_df = query(
        "stitch_search_history",
        trends=[searches(0, 10, "fever"), searches(28, 1, "fever")],
        landed_files=[
            make_snapshot(30, {7: 100, 14: 80}),
            make_snapshot(31, {14: 40, 21: 100}),
            make_snapshot(32, {21: 50, 28: 100}),
            landed_file_row("empty", "search", "", "fever", 33),
        ],
    )
    assert rows(
        history_df, "week_start", "extract_date", "scale_factor", "scaled_volume"
    ) == [
        (day(0), None, 0.25, 2.5),
        (day(7), day(30), 0.25, 25),
        (day(14), day(31), 0.5, 20),
        (day(21), day(32), 1, 50),
        (day(28), day(32), 1, 100),
    ]
