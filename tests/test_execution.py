"""Physical plan and shuffle checks that guard query scalability."""

import inspect

import pytest

from tests.builders import (
    make_complete_reports,
    region_city_row,
    save_tables,
    temperature,
    trust,
)
from tests.compare import collect_shuffle_stats
from wardlens.catalog import get_package_queries
from wardlens.sources.tables import TableFolder

ANALYSES = {
    name: query
    for package in ("views", "reports")
    for name, query in get_package_queries(package).items()
    if "output_dir" not in inspect.signature(query).parameters
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name: str) -> str:
        ANALYSES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_use_only_equi_joins_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    for operator in ("CartesianProduct", "NestedLoop", "Python", "InPandas", "InArrow"):
        assert operator not in plan


def test_capacity_view_scans_four_fact_columns_once(plan_of):
    plan = plan_of("capacity_features")
    assert plan.count("fact_daily.parquet") == 1
    assert (
        "struct<report_date:date,org_key:bigint,metric_name:string,metric_value:double>"
        in plan
    )


def test_metric_filter_is_pushed_down_to_scan(plan_of):
    assert "In(metric_name, [beds_occupied,beds_open])" in plan_of(
        "high_pressure_spells"
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_pressured_trusts")


@pytest.mark.parametrize(
    "name, most", [("capacity_features", 4), ("daily_system_pressure", 3)]
)
def test_trust_day_shuffle_count_is_bounded_without_broadcasts(
    spark, sample_dir, no_broadcasts, name, most
):
    trust_day_count = ANALYSES["pivot_metrics"](spark, sample_dir).count()
    shuffles = collect_shuffle_stats(ANALYSES[name](spark, sample_dir))
    assert 0 < sum(records > 0.9 * trust_day_count for _, records in shuffles) <= most


def test_enrichment_shuffles_facts_once(spark, sample_dir, no_broadcasts):
    shuffles = collect_shuffle_stats(ANALYSES["enriched_metrics"](spark, sample_dir))
    fact_count = TableFolder(spark, sample_dir)["fact_daily"].count()
    assert [records for columns, records in shuffles if "metric_value" in columns] == [
        fact_count
    ]


def test_enrichment_shuffles_trust_names_once_per_month(spark, tmp_path, no_broadcasts):
    reports = make_complete_reports(days=40, trusts=50, metrics=1)
    trusts = [trust(key) for key in range(50)]
    data_dir = save_tables(tmp_path, fact_daily=reports, dim_org=trusts)
    shuffles = collect_shuffle_stats(ANALYSES["enriched_metrics"](spark, data_dir))
    assert max(
        records for columns, records in shuffles if "trust_name" in columns
    ) == 2 * len(trusts)


def test_weather_outside_report_dates_does_not_force_fact_shuffle(spark, tmp_path):
    data_dir = save_tables(
        tmp_path,
        fact_daily=make_complete_reports(days=2, trusts=2, metrics=2),
        dim_org=[trust(1)],
        region_city=[region_city_row()],
        weather=[temperature(offset, offset / 7) for offset in range(30_000)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    shuffles = collect_shuffle_stats(ANALYSES["enriched_metrics"](session, data_dir))
    assert not any("metric_value" in columns for columns, _ in shuffles)


def test_weather_is_not_replicated_with_many_shuffle_partitions(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffles = collect_shuffle_stats(ANALYSES["temperature_impact"](session, small_dir))
    weather_counts = [
        records
        for columns, records in shuffles
        if {"city", "region_temp_mean"} <= columns
    ]
    assert 0 < sum(weather_counts) <= TableFolder(session, small_dir)["weather"].count()
