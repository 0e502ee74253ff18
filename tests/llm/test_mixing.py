import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import has_python_operator
from wardlens.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from wardlens.llm.queries import mixed_sources
from wardlens.sources.tables import literal_table

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def docs(spark):
    """Build 8,000 web rows (amount 1), plus 1,500 book and 500 null-source rows (amount 4)."""
    source = F.when(F.col("id") < 8000, "web").when(F.col("id") < 9500, "books")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.lit("text").alias("text"),
        source.alias("source"),
        F.when(F.col("id") < 8000, 1).otherwise(4).alias("amount"),
    )


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 7.5, 2000.0])
def test_poisson_quantile_inverts_cdf(spark, mean):
    def reference_quantile(probability):
        count, cdf = 0, math.exp(-mean)
        while cdf <= probability:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    probabilities = [0.001, 0.2, 0.5, 0.75, 0.999999]
    df = literal_table(spark, [(p,) for p in probabilities], "p double")
    result = df.select("p", poisson_quantile(F.col("p"), F.lit(mean)))
    assert rows(result) == [(p, reference_quantile(p)) for p in probabilities]


def test_samples_by_weight_and_drops_unweighted_sources(docs):
    mixed = mix_sources(docs, fixed_weights({"web": 1, "books": 3}), epochs=2)
    counts = dict(rows(mixed.groupBy("source").count()))
    assert counts == pytest.approx({"web": 5000, "books": 15_000}, rel=0.05)
    assert not has_python_operator(mixed)


def test_shares_use_amount_column_and_include_null_source(docs):
    mixed = mix_sources(docs, tempered_weights(0), F.col("amount"))
    amounts = dict(rows(mixed.groupBy("source").agg(F.sum("amount"))))
    assert amounts == pytest.approx(
        dict.fromkeys(["web", "books", None], 16_000 / 3), rel=0.1
    )


def test_copy_counts_are_poisson_and_order_is_random(docs):
    mixed = mix_sources(docs, tempered_weights(1)).collect()

    histogram = Counter(Counter(row.doc_id for row in mixed).values())
    for k in (1, 2, 3):
        assert histogram[k] / 10_000 == pytest.approx(
            1 / math.e / math.factorial(k), abs=0.02
        )
    assert len({(row.doc_id, row["copy"]) for row in mixed}) == len(mixed)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(row.source == "web" for row in mixed[:1000]) == pytest.approx(
        800, abs=50
    )


def test_result_depends_on_seed_but_not_physical_plan(docs, request):
    expected = mix_sources(docs, tempered_weights(0.5)).collect()
    request.getfixturevalue("no_broadcasts")
    assert mix_sources(docs.repartition(3), tempered_weights(0.5)).collect() == expected
    assert mix_sources(docs, tempered_weights(0.5), seed=1).collect() != expected


def test_heavy_upsampling_repartitions_without_changing_result(docs, monkeypatch):
    def run_mix():
        mixed = mix_sources(docs, fixed_weights({"web": 1, "books": 1}, others=8))
        is_repartitioned = (
            "hashpartitioning(draw"
            in mixed._jdf.queryExecution().executedPlan().toString()
        )
        return is_repartitioned, mixed.collect()

    is_repartitioned, mixed = run_mix()
    assert is_repartitioned
    assert sum(row.source is None for row in mixed) == pytest.approx(8000, rel=0.05)
    monkeypatch.setattr("wardlens.llm.mixing.MAX_RATE_IN_PLACE", math.inf)
    assert run_mix() == (False, mixed)


def test_preserves_edge_case_rows_and_overwrites_conflicting_columns(spark):
    edge_cases = [
        (1, None, None),
        (2, "", "a"),
        (2, "", "a"),
        (None, "x" * 200_000, "a"),
    ]
    df = literal_table(spark, edge_cases, SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("rate", "row", "size", "copy")}
    )
    mixed = mix_sources(df, tempered_weights(1), F.lit(None).cast("long"), epochs=20)

    assert mixed.columns == [*df.columns, "shuffle_key"]
    assert set(rows(mixed, "doc_id", "text", "source")) == set(edge_cases)
    assert set(rows(mixed, "rate", "row", "size")) == {("mine",) * 3}
    assert set(Counter(rows(mixed.filter("doc_id = 2"), "copy")).values()) == {2}


def test_empty_input_or_weights_return_no_rows(spark, docs):
    assert (
        mix_sources(literal_table(spark, [], SCHEMA), tempered_weights(0.5)).count()
        == 0
    )
    assert mix_sources(docs, fixed_weights({})).count() == 0
    with pytest.raises(ValueError):
        fixed_weights({"web": -1})


def test_null_n_chars_falls_back_to_text_length(spark, docs, tmp_path):
    n_chars = F.when(F.col("source") == "web", 4)
    docs.withColumn("n_chars", n_chars).write.parquet(f"{tmp_path}/documents.parquet")
    counts = dict(rows(mixed_sources(spark, str(tmp_path)).groupBy("source").count()))
    assert counts["web"] / counts[None] == pytest.approx(math.sqrt(8000 / 500), rel=0.1)


def test_query_preserves_corpus_size(spark, corpus_dir):
    assert mixed_sources(spark, corpus_dir).count() == pytest.approx(1000, rel=0.15)
