"""Test that data quality checks detect injected defects and estimates are close to exact results."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, beds, day, report, table, tables, temperature, trust
from tests.compare import assert_same_rows, rows, run_sql
from wardlens.crosscheck import statement
from wardlens.quality import audit, coverage, integrity, profiles, queries, sketches
from wardlens.sources.tables import TableFolder, literal_table


def test_over_capacity_counts_only_rows_with_both_values(spark):
    reports = [*beds(0, 1, 110), *beds(1, 1, 50), *beds(2, 1, 5, 0), *beds(3, 1, None)]
    result_df = integrity.count_over_capacity(table(spark, "fact_daily", reports))
    assert rows(result_df) == [
        ("fact_cc_adult", 0, 0, None),
        ("fact_ga_beds", 3, 2, 110),
    ]


def test_daily_null_count_threshold_is_exclusive(spark):
    reports = [report(0, 1, "beds_open", None)] * 50 + [
        report(1, 1, "beds_open", None)
    ] * 51
    result_df = integrity.null_heavy_days(table(spark, "fact_daily", reports))
    assert rows(result_df) == [("Nulls by Date", "2024-01-02", 51)]


def test_empty_warehouse_reports_zero_counts_and_passes_audit(spark, tmp_path):
    empty_tables = tables(spark)
    trends = {"trends": empty_tables["trends"]}

    assert rows(audit.run_audit(empty_tables, str(tmp_path))) == [
        (name, 0, True) for name in sorted(audit.CHECK_NAMES)
    ]
    assert rows(integrity.count_orphans(empty_tables), "mismatched_count") == [(0,)] * 9
    assert rows(profiles.warehouse_summary(empty_tables), "total_records") == [(0,)] * 6
    assert (
        rows(profiles.column_profile(trends), "row_count", "max_length")
        == [(0, None)] * 3
    )
    assert rows(profiles.numeric_profile(trends), "value_count", "p50") == [(0, None)]


def test_saved_findings_match_scorecard_counts(spark, sample_dir, tmp_path):
    scorecard_df = queries.audit_warehouse_quality(spark, sample_dir, str(tmp_path))

    saved_counts = Counter()
    for name in ("rows", "groups", "identifiers"):
        for finding in spark.read.parquet(
            f"{tmp_path}/findings/{name}.parquet"
        ).collect():
            saved_counts[finding.check_name] += finding.asDict().get("issues", 1)
    assert saved_counts == dict(rows(scorecard_df, "check_name", "issue_count"))


def test_union_of_accepted_and_quarantined_rows_equals_fact_table(
    spark, small_dir, tmp_path
):
    inputs = TableFolder(spark, small_dir)
    accepted_df, quarantined_df = audit.quarantine_orphans(inputs, str(tmp_path))
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.select(accepted_df.columns)),
        inputs["fact_daily"],
    )


def test_date_profile_validates_string_columns(spark):
    values = ["2024-02-29", "20240229", "2023-02-29", "last week", None]
    df = literal_table(
        spark, [(value, 1) for value in values], "`Load.Date` string, n int"
    )
    result_df = profiles.date_column_profile({"loads": df})
    assert rows(result_df) == [("loads", "Load.Date", "string", 5, 1, 2)]


def test_reporting_gaps_span_break_between_winters(spark):
    reports = [report(offset, 1, "beds_open", 1) for offset in (0, 1, 300, 301)]
    reports += [
        report(0, 2, "beds_open", 1, reported_at=at(2)),
        report(301, 2, "beds_open", None),
    ]
    inputs = tables(spark, fact_daily=reports, dim_org=[trust(1), trust(2), trust(3)])

    result_df = coverage.trust_completeness(inputs["fact_daily"], inputs["dim_org"])
    assert rows(result_df.drop("trust_code")) == [
        (1, 4, 0, 1.0, 0, 0),
        (2, 1, 3, 0.25, 3, 1),
        (3, 0, 4, 0.0, 4, 0),
    ]


def test_weather_coverage_includes_leading_and_trailing_gaps(spark):
    days_by_city = {
        "full": [-1, 0, 1, 2, 3, 3],
        "late": [2, 3],
        "stopped": [0],
        "expired": [-5, -4],
    }
    weather = [
        temperature(d, None, city)
        for city, offsets in days_by_city.items()
        for d in offsets
    ]

    assert rows(
        coverage.weather_coverage(table(spark, "weather", weather), days=3)
    ) == [
        ("expired", 0, 2, 0, 4, day(0), 4),
        ("full", 5, 1, 4, 0, None, 0),
        ("late", 2, 0, 2, 2, day(0), 2),
        ("stopped", 1, 0, 1, 3, day(1), 3),
    ]


@pytest.mark.parametrize(
    "query, exact",
    [
        (queries.approx_fact_profile, "exact_fact_profile"),
        (queries.approx_pressure_reach, "exact_pressure_reach"),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(spark, awkward_dir, query, exact):
    estimated = query(spark, awkward_dir).toArrow()
    key = estimated.column_names[0]
    expected = run_sql(statement(exact), awkward_dir).sort_by(key).to_pydict()

    assert estimated.sort_by(key).to_pydict() == {
        column: (
            pytest.approx(values, rel=0.05) if column.startswith("approx") else values
        )
        for column, values in expected.items()
    }


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    fact_df = spark.range(200_000).select(
        F.lit("beds_open").alias("metric_name"),
        F.lit(day(0)).alias("report_date"),
        F.col("id").cast("string").alias("trust_code"),
        F.when(F.col("id") % 2 == 0, "").alias("region_name"),
    )
    estimate_cols = ["approx_trusts", "approx_regions", "approx_trust_days"]
    baseline = rows(sketches.metric_profile(fact_df), *estimate_cols)
    with_duplicates = rows(
        sketches.metric_profile(fact_df.union(fact_df).repartition(3)), *estimate_cols
    )

    expected_count = pytest.approx(200_000, rel=0.05)
    assert baseline == with_duplicates == [(expected_count, 1, expected_count)]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, awkward_dir):
    facts = run_sql(
        "FROM fact_daily WHERE metric_value IS NOT NULL", awkward_dir
    ).to_pandas()
    estimates = queries.approx_metric_quantiles(spark, awkward_dir).collect()

    assert len(estimates) == facts.metric_name.nunique()
    for row in estimates:
        values = np.sort(facts.metric_value[facts.metric_name == row.metric_name])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            *values[[0, -1]],
        )
        for name, probability in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.01 * len(values) + 1
            )


def test_saved_summaries_support_arbitrary_date_ranges(spark, small_dir, tmp_path):
    reach_df = queries.approx_pressure_reach(spark, small_dir, str(tmp_path))
    latest_row = reach_df.orderBy(F.desc("report_date")).first()
    summaries_df = spark.read.parquet(f"{tmp_path}/pressure_summaries.parquet")

    def estimate_trust_count(start_offset, end_offset):
        dates = (
            latest_row.report_date + timedelta(offset)
            for offset in (start_offset, end_offset)
        )
        return (
            sketches.pressure_reach_between(summaries_df, *dates).first().approx_trusts
        )

    assert estimate_trust_count(-6, 0) == latest_row.approx_trusts_7_days > 0
    assert estimate_trust_count(1, 9) == 0
