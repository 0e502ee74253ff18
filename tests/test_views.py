"""Tests for the analytical views, using hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    beds,
    day,
    region_city_row,
    report,
    searches,
    table,
    tables,
    temperature,
    trust,
)
from tests.compare import assert_same_rows, rows, run_sql
from wardlens.crosscheck import statement
from wardlens.sources.tables import TableFolder
from wardlens.views import capacity, geography, queries, readings, search
from wardlens.views.days import region_days, trust_days
from wardlens.views.feature_store import FeatureStore


def make_date_rows(*offsets):
    return [{"cal_date": day(offset)} for offset in offsets]


def test_trust_days_uses_max_value_and_includes_days_with_any_metric(spark):
    reports = [
        *beds(0, 1, 80, 90),
        *beds(0, 1, None, 100),
        report(1, 1, "ae_diverts", 2),
    ]
    inputs = tables(spark, fact_daily=[*reports, *beds(0, 9, 50)], dim_org=[trust(1)])

    assert rows(
        trust_days(inputs), "report_date", "ga_beds_open", "ga_occupancy_rate"
    ) == [
        (day(0), 100, 0.8),
        (day(1), None, 0),
    ]


def test_region_sums_ignore_nulls_per_column(spark):
    reports = [*beds(0, 1, 90), *beds(0, 2, None)]
    inputs = tables(spark, fact_daily=reports, dim_org=[trust(1), trust(2)])
    regions_df = region_days(trust_days(inputs))
    assert rows(regions_df, "region_occupancy_rate", "count_trusts_reporting") == [
        (0.45, 2)
    ]


def test_row_windows_span_gaps_and_renames_but_calendar_windows_do_not(spark):
    reports = [
        *beds(0, 1, 75),
        *beds(1, 1, 5, 0),
        *beds(90, 1, None),
        *beds(200, 2, 75),
    ]
    inputs = tables(spark, fact_daily=reports, dim_org=[trust(1), trust(2, code="T1")])
    row_window_df = capacity.capacity_view(inputs)
    calendar_window_df = capacity.calendar_features(trust_days(inputs))

    assert rows(
        row_window_df, "report_date", "ga_occupancy_7day_avg", "ga_occupied_lag_1"
    ) == [
        (day(0), 0.75, None),
        (day(1), 0.375, 75),
        (day(90), 0.375, 5),
        (day(200), 0.5, None),
    ]
    assert rows(
        calendar_window_df, "report_date", "occupancy_7day_avg", "occupied_lag_1"
    ) == [
        (day(0), 0.75, None),
        (day(1), 0.375, 75),
        (day(90), None, None),
        (day(200), 0.75, None),
    ]


def test_blockwise_history_for_skewed_trust_code_matches_default_path(
    spark, monkeypatch
):
    keys = range(capacity.MAX_KEYS_PER_CODE + 20)
    reports = [
        row for key in keys for d in range(100) for row in beds(d, key, (key * d) % 97)
    ]
    reports += [row for d in range(10) for row in beds(d, 1000, d)]
    trusts = [trust(1000), *(trust(key, code="X") for key in keys)]
    inputs = tables(spark, fact_daily=reports, dim_org=trusts)

    monkeypatch.setattr(capacity, "KEYS_PER_BLOCK", 25)
    blockwise_df = capacity.with_history(trust_days(inputs), inputs["dim_org"])
    assert (
        not blockwise_df.inputFiles()
    ), "the view must stay lazy, with no scratch copy"
    monkeypatch.setattr(capacity, "MAX_KEYS_PER_CODE", len(keys))
    assert_same_rows(
        blockwise_df, capacity.with_history(trust_days(inputs), inputs["dim_org"])
    )


@pytest.fixture
def repeated_context(spark):
    return tables(
        spark,
        fact_daily=[
            report(d, key, "beds_open", 1)
            for d, key in [(3, 1), (3, 2), (4, 1), (3, 9)]
        ],
        dim_org=[trust(1), trust(2, region=None)],
        dim_date=make_date_rows(3),
        region_city=[region_city_row()],
        weather=[temperature(3, 1), temperature(3, 2), temperature(4, 7)],
        trends=[
            searches(0, 10),
            searches(0, 20),
            searches(2, 15),
            searches(2, 99, "Cold and flu"),
        ],
    )


def test_context_joins_do_not_duplicate_or_drop_trust_days(repeated_context):
    capacity_df = capacity.capacity_view(repeated_context)
    assert rows(
        capacity_df, "report_date", "org_key", "region_temp_mean", "trend_cold_flu"
    ) == [
        (day(3), 1, 1.5, 20),
        (day(3), 2, None, None),
        (day(4), 1, 7, None),
    ]


def test_enriched_readings_keep_orphans_and_fan_out_on_duplicate_context(
    repeated_context,
):
    enriched_df = readings.enrich_readings(repeated_context)
    assert rows(enriched_df, "trust_code", "temp_mean", "trend_cold_flu") == [
        *[(None, None, volume) for volume in (15, 20)],
        *[("T1", degrees, volume) for degrees in (1, 2) for volume in (15, 20)],
        ("T1", 7, None),
        *[("T2", None, volume) for volume in (15, 20)],
    ]


def test_weekly_trend_covers_exactly_seven_days(spark):
    inputs = tables(
        spark, trends=[searches(6, 40)], dim_date=make_date_rows(5, 6, 12, 13)
    )
    expanded_df = search.expand_weeks_to_days(inputs["trends"], inputs["dim_date"])
    calendar_df = search.compute_calendar_interest(inputs["trends"], inputs["dim_date"])

    columns = ["cal_date", "trend_cold_flu"]
    week_rows = [(day(6), 40), (day(12), 40)]
    assert rows(expanded_df, *columns) == week_rows
    assert rows(calendar_df, *columns) == [(day(5), None), *week_rows, (day(13), None)]


def test_nulls_are_imputed_only_within_known_region(spark):
    values = [
        ("North", 1),
        ("North", 1),
        ("North", 7),
        ("North", None),
        ("South", None),
    ]
    values += [(None, 5), (None, None)]
    reports = [
        report(0, 1, "beds_open", value, region_name=region) for region, value in values
    ]
    imputed_df = readings.fill_with_regional_mean(table(spark, "fact_daily", reports))

    assert imputed_df.count() == len(values)
    assert rows(imputed_df.filter("is_imputed"), "region_name", "filled_value") == [
        ("North", 3)
    ]


def test_built_in_region_city_mapping_covers_english_regions(spark):
    regions = ["North West", "South East", "Atlantis"]
    dim_org = table(
        spark, "dim_org", [trust(key, region) for key, region in enumerate(regions)]
    )
    coverage_df = geography.get_weather_coverage(
        dim_org, geography.build_england_region_city(spark)
    )

    assert [row.weather_coverage_status for row in coverage_df.collect()] == [
        "Unknown Coverage",
        "Covered - Liverpool/Manchester",
        "Missing - Using London as proxy",
    ]


def test_publishing_replaces_all_dashboard_views(spark, small_dir, tmp_path):
    spark.range(1).createOrReplaceTempView("regional_pressure")
    queries.publish_dashboard_views(spark, small_dir, str(tmp_path))

    for name in ("capacity_features", "regional_pressure", "demand_drivers"):
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), run_sql(statement(name), small_dir)
        )


def test_out_of_order_incremental_refreshes_match_full_rebuild(
    spark, small_dir, tmp_path
):
    inputs = TableFolder(spark, small_dir)
    bucket_col = F.pmod(
        F.hash("report_date", "trust_code", F.col("metric_name") == "beds_open"), 3
    )
    store = FeatureStore(spark, str(tmp_path), inputs["dim_org"])

    store.build(inputs["fact_daily"].filter(bucket_col == 0))
    for bucket in (2, 1):
        store.refresh(inputs["fact_daily"].filter(bucket_col == bucket))

    refreshed_df = store.read().drop("is_new")
    assert_same_rows(
        refreshed_df, capacity.capacity_view(inputs).select(refreshed_df.columns)
    )


def test_late_report_rewrites_only_affected_partitions(spark, tmp_path):
    def list_feature_files():
        return set(tmp_path.glob("features/report_date=*/*.parquet"))

    store = FeatureStore(spark, str(tmp_path), table(spark, "dim_org", [trust(1)]))
    on_time_reports = [
        row for offset in range(12) if offset != 2 for row in beds(offset, 1, 50)
    ]
    late_df = table(spark, "fact_daily", beds(2, 1, 80))

    store.build(table(spark, "fact_daily", on_time_reports))
    files_after_build = list_feature_files()
    store.refresh(late_df)
    files_after_refresh = list_feature_files()
    store.refresh(late_df)

    rewritten_partitions = {
        path.parent.name for path in files_after_refresh - files_after_build
    }
    assert rewritten_partitions == {
        f"report_date={day(offset)}" for offset in range(2, 9)
    }
    assert list_feature_files() == files_after_refresh
    assert rows(
        store.read().filter("is_new"), "report_date", "ga_occupancy_7day_avg"
    ) == [(day(2), 0.6)]
