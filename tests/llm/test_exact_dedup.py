import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, run_corpus_sql, make_docs_with_ids
from wardlens.crosscheck import statement
from wardlens.llm.exact_dedup import find_exact_duplicates
from wardlens.llm.queries import exact_copies


def brute_force_exact_dedup(texts):
    normalized = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    return [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            doc_id == normalized.index(text),
        )
        for doc_id, text in enumerate(normalized)
    ]


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    texts = ["a b", "a \t\nb", "a\x0bb", " a b", "A b", "a b", None, "", " ", "\n\n"]
    assert [row[1] for row in rows(find_exact_duplicates(documents(spark, texts)))] == [
        *(0, 0, 0, 3, 4, 5),
        *(6, 6, 8, 8),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_texts_that_end_or_differ_at_radix_digit_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "é" * (n // 2) + "a" * (n % 2) + suffix
        for n in range(70)
        for suffix in ("", "x", "\0")
    ]
    texts += rng.choices(texts, k=200) + ["hot " * 50] * 300
    result = find_exact_duplicates(documents(spark, texts), first_digit_bytes=1)
    assert rows(result) == brute_force_exact_dedup(texts)


def test_very_long_texts_are_compared_in_full(spark):
    prefix = "word " * 400_000
    texts = [prefix + "a", prefix + "b", prefix + "a", prefix]
    assert rows(
        find_exact_duplicates(documents(spark, texts))
    ) == brute_force_exact_dedup(texts)


def test_duplicate_and_null_ids(spark):
    docs = make_docs_with_ids(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c")]
    )
    assert rows(find_exact_duplicates(docs)) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        *[(1, 1, 2, True)] * 3,
    ]


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    extra_columns = ["group", "size", "row", "a.b", "KEPT"]
    docs = documents(spark, ["a", "a"]).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )
    result = find_exact_duplicates(docs)
    assert result.columns == [
        "doc_id",
        *extra_columns[:-1],
        "kept",
        "keep_id",
        "group_size",
    ]
    assert rows(result) == [
        (0, *["mine"] * 4, True, 0, 2),
        (1, *["mine"] * 4, False, 0, 2),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_joins_preserve_map_columns(spark):
    docs = documents(spark, ["a", "a"]).withColumn(
        "tags", F.create_map(F.lit("k"), "doc_id")
    )
    assert rows(find_exact_duplicates(docs)) == [
        (0, {"k": 0}, 0, 2, True),
        (1, {"k": 1}, 0, 2, False),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(statement("exact_copies"), corpus_dir)
    assert_same_rows(exact_copies(spark, corpus_dir), expected)
