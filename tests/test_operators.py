"""Test skew-resistant operators against simple, single-task reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import assert_same_rows, rows, collect_shuffle_stats
from wardlens.operators import joins, series
from wardlens.operators.components import connected_components
from wardlens.operators.ordering import number_rows, rank_within, running_total
from wardlens.operators.quantiles import describe
from wardlens.operators.reshape import keep_max_per_key
from wardlens.sizing import fits_broadcast
from wardlens.sources.tables import literal_table


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Disable AQE partition coalescing so that small shuffles still span multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return rows split equally among exact duplicates on key 0, null keys and regular keys."""
    bucket = F.col("id") % 3
    return spark.range(12_000, numPartitions=200).select(
        F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 500).alias("key"),
        F.when(bucket == 0, 0).otherwise(F.col("id")).alias("value"),
    )


@pytest.fixture
def lookup(spark):
    entries = [(key, f"label {key}") for key in range(400)] + [
        (7, "again"),
        (None, "never"),
    ]
    return literal_table(spark, entries, "key bigint, label string")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    expected_df = skewed.join(lookup, "key", how)
    assert_same_rows(joins.join_salted(skewed, lookup, ["key"], how), expected_df)


def test_inaccurate_skew_hint_does_not_change_result(spark, skewed, lookup):
    hint_df = literal_table(
        spark, [(7, 900), (8, 1)], f"key bigint, {joins.WEIGHT} bigint"
    )
    joined_df = joins.join_salted(skewed, lookup, ["key"], skewed_like=hint_df)
    assert_same_rows(joined_df, skewed.join(lookup, "key", "left"))


def test_hot_and_null_keys_are_spread_across_partitions(skewed, lookup, no_broadcasts):
    joined_df = joins.join_lookup(skewed, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    key_partition_counts = Counter(rows(joined_df, "key", "task"))

    assert sum(key == 0 for key, _ in key_partition_counts) > 3
    assert sum(key is None for key, _ in key_partition_counts) > 3


def test_lookup_is_broadcast_only_within_size_threshold(spark, lookup):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("dimension_is_small", [True, False])
def test_null_and_unknown_keys_are_orphans(spark, request, dimension_is_small):
    if not dimension_is_small:
        request.getfixturevalue("no_broadcasts")
    fact_df = literal_table(spark, [(1,), (2,), (None,)], "key int")
    dim_df = literal_table(spark, [(1,), (1,), (None,)], "key int")
    flagged_df = joins.flag_orphans(fact_df, dim_df, "key", "is_orphan")
    assert rows(flagged_df) == [(None, True), (1, False), (2, True)]


def test_running_total_matches_window_sum(spark):
    group = F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 == 7, "cold")
    df = spark.range(3000).select(
        "id", group.alias("group"), (F.hash("id") % 50).alias("n")
    )
    order = [F.desc("n"), "id"]

    assert_same_rows(
        running_total(df, F.col("n"), "total", order, by=["group"]),
        df.withColumn(
            "total", F.sum("n").over(Window.partitionBy("group").orderBy(*order))
        ),
    )


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = number_rows(spark.range(1000), "n", [F.desc("id")])
    assert rows(numbered_df) == [(row_id, 1000 - row_id) for row_id in range(1000)]


@pytest.mark.parametrize("dense", [False, True])
def test_large_group_ranking_matches_default_ranking(spark, dense):
    score = F.when(F.col("id") % 3 == 0, 0.5).when(
        F.col("id") % 11 > 0, F.hash("id") % 200 / 7
    )
    df = spark.range(2000).select(
        "id", F.when(F.col("id") % 5 > 0, "big").alias("group")
    )
    assert_same_rows(
        rank_within(df, score, "rank", ["group"], dense, large_groups=True),
        rank_within(df, score, "rank", ["group"], dense),
    )


def test_lookup_rows_are_replicated_only_for_large_groups(spark, no_broadcasts):
    city = F.when(F.col("id") < 30, "big").when(
        F.col("id") < 39, F.col("id").cast("string")
    )
    members_df = spark.range(40).select("id", city.alias("city"))
    dates = F.explode(F.sequence(F.lit(1), F.lit(5))).alias("date")
    lookup_df = (
        members_df.select("city")
        .distinct()
        .select("city", dates)
        .withColumn("n", F.hash("city"))
    )
    fact_df = members_df.select("*", dates)
    join_keys = ["city", "date"]

    joined_df = joins.join_salted_by_members(
        fact_df, lookup_df.dropna(), join_keys, members_df, members_per_shard=10
    )
    assert_same_rows(joined_df, fact_df.join(lookup_df, join_keys, "left"))
    assert {
        records
        for columns, records in collect_shuffle_stats(joined_df)
        if "n" in columns
    } == {5 * (3 + 9)}


@pytest.mark.parametrize("block_rows", [1, 6, 7, 50])
def test_blockwise_trailing_window_matches_single_window(spark, block_rows):
    df = spark.range(300).select("id", (F.col("id") % 7 == 0).alias("group"))
    block_id = F.floor(F.col("id") / block_rows)

    def build_window_exprs(window):
        return {
            "sum": F.sum("id").over(window.rowsBetween(-6, 0)),
            "lag": F.lag("id").over(window),
        }

    assert_same_rows(
        series.with_trailing_rows(
            df, ["group"], ["id"], 6, build_window_exprs, block_id
        ),
        series.with_trailing_rows(df, ["group"], ["id"], 6, build_window_exprs),
    )


def test_date_gap_ends_consecutive_run(spark):
    df = literal_table(
        spark, [(1, day(n)) for n in (0, 1, 3)] + [(2, day(2))], "k int, d date"
    )
    assert rows(series.summarize_runs(df, ["k"], "d")) == [
        (1, day(0), day(1)),
        (1, day(3), day(3)),
        (2, day(2), day(2)),
    ]


def test_quantiles_are_exact_and_interpolated(spark):
    rng = np.random.default_rng(1)
    samples = {
        "by hand": [1, 2, 3, 10],
        "single": [4],
        "mostly zero": [0] * 500 + list(rng.normal(size=700)),
    }
    entries = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    entries += [("single", None), ("empty", None)]
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

    df = literal_table(spark, entries, "name string, value double")
    stats_df = describe(df, "value", ["name"], probabilities)

    actual = {
        name: quartiles for name, *quartiles in rows(stats_df, "name", *probabilities)
    }
    assert actual["by hand"] == [1.75, 2.5, 4.75]
    assert actual == {
        name: pytest.approx(list(np.quantile(values, list(probabilities.values()))))
        for name, values in samples.items()
    }


def test_keeps_max_version_per_key_with_nulls_last(spark):
    versions = [("a", 1, 9.0), ("a", 2, None), ("b", 1, None), ("b", 1, -3.0)]
    df = literal_table(spark, versions, "key string, version int, value double")
    deduplicated_df = keep_max_per_key(df, ["key"], ["version", "value"])
    assert rows(deduplicated_df) == [("a", 2, None), ("b", 1, -3.0)]


def test_connected_components_match_in_memory_reference(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(2000)]
    star_edges = [(-1, -node) for node in range(2, 1000)]
    random_edges = [tuple(rng.choices(range(5000, 5600), k=2)) for _ in range(300)]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [(9000, 9000), chain_edges[0], (2**62, -(2**62))]
    )

    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))

    actual = {}
    for node, label in rows(
        connected_components(literal_table(spark, edges, "a long, b long"))
    ):
        actual.setdefault(label, []).append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )
