"""Check each query with reference SQL against DuckDB on tables with many nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from wardlens.catalog import get_all_queries
from wardlens.crosscheck import has_statement, statement

QUERIES = get_all_queries()

# Expected sort keys for reports that guarantee row order.
SORT_ORDERS = {
    "daily_system_pressure": [("report_date", "descending")],
    "week_over_week": [("year", "descending"), ("week_num", "descending")],
    "weekly_region_ranking": [
        ("year", "descending"),
        ("week_num", "descending"),
        ("pressure_rank", "ascending"),
    ],
    "trust_vs_region": [
        ("report_date", "descending"),
        ("variance_from_regional_avg", "descending"),
    ],
    "early_warning_signals": [
        ("report_date", "descending"),
        ("region_name", "ascending"),
    ],
    "temperature_impact": [("avg_cc_patients", "descending")],
    "nulls_by_region": [("null_count", "descending")],
    "nulls_by_date": [("null_count", "descending")],
    "trusts_per_region": [("trust_count", "descending")],
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    test_fn = test_query_returns_what_its_sql_states
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.obj is test_fn
    ]

    def run_query(name):
        return QUERIES[name](spark, awkward_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_returns_what_its_sql_states(results, awkward_dir, name):
    result = results[name].result()

    assert result.num_rows > 0
    assert_same_rows(result, run_sql(statement(name), awkward_dir))
    if name in SORT_ORDERS:
        assert result.equals(result.sort_by(SORT_ORDERS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "build_star_schema",
        "capacity_features",
        "cold_snap_planning",
        "daily_system_pressure",
        "dedup_source_files",
        "enriched_metrics",
        "impute_regional_mean",
        "quarantine_orphan_facts",
        "simulate_winter_scenarios",
        "stream_enriched_reports",
        "trust_identity_groups",
        "trust_vs_region",
        "weekly_region_ranking",
    ],
)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, small_dir, no_broadcasts, name
):
    assert_same_rows(
        QUERIES[name](spark, small_dir), run_sql(statement(name), small_dir)
    )
