import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import documents, generate_prose, make_docs_with_ids
from wardlens.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from wardlens.llm.frames import read_table
from wardlens.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardlens.llm.queries import quality_verdicts
from wardlens.sources.tables import literal_table

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_stats(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.9) | (features.b > 0.6) & (features.c <= 0.3)
    ).to_numpy()
    rules = learn_rules(features[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.02))

    predicted = np.any([rule.holds(features[4000:]) for rule in rules], axis=0)
    assert (predicted == true_labels[4000:]).mean() > 0.99
    assert len(rules) <= 5


def test_first_matching_rule_determines_verdict(spark):
    narrow_rule = Rule((Condition("x", True, 2), Condition("x", False, 3)))
    rules = [narrow_rule, Rule((Condition("x", True, 1),))]
    verdicts = spark.range(1, 5).select(
        "id", first_matching_rule(rules, {"x": F.col("id")})
    )
    assert rows(verdicts) == [
        (1, None),
        (2, "x > 1"),
        (3, "x > 2 and x <= 3"),
        (4, "x > 1"),
    ]


def test_stats_match_brute_force_on_boundary_cases(spark):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        "".join(rng.choices("ab é\n\t<", k=rng.randint(0, 200))) for _ in range(300)
    ]
    texts += [
        " ".join(distinct_words[:n] + ["x"] * k)
        for n, k in [(49, 0), (50, 0), (30, 30), (30, 31)]
    ]
    verdicts = apply_quality_rules(documents(spark, texts), [])
    assert rows(verdicts, "doc_id", *BASE_COLUMNS) == [
        (i, *brute_force_quality_stats(t)) for i, t in enumerate(texts)
    ]
    assert [kept for _, kept in rows(verdicts, "doc_id", "kept")[-4:]] == [
        False,
        True,
        True,
        False,
    ]


def test_handles_edge_case_rows_column_name_collisions_and_unusable_labels(spark):
    long_text = generate_prose(random.Random(0), 250_000)
    docs = make_docs_with_ids(
        spark, [(None, None), (1, ""), (2, long_text), (2, long_text)]
    )
    docs = docs.withColumns({"counts": F.lit("mine"), "kept": F.lit("mine")})
    labels = [(1, 0), (1, 1), (2, 1), (None, 0), (3, 0), (2, None)]
    labels = literal_table(spark, labels, "doc_id bigint, quality int")

    assert learn_quality_rules(docs, labels) == []
    assert rows(apply_quality_rules(docs, []), "doc_id", "counts", "kept") == [
        *[(None, "mine", False), (1, "mine", False)],
        *[(2, "mine", True)] * 2,
    ]
    empty_docs = documents(spark, [])
    assert (
        apply_quality_rules(empty_docs, learn_quality_rules(empty_docs, labels)).count()
        == 0
    )


def test_rules_generalise_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 3 > 0"))
    verdicts = apply_quality_rules(docs, rules).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    is_correct = F.isnull("rejected_by") == (F.col("quality") == 1)
    assert verdicts.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.96


def test_rules_learned_from_few_labels_keep_long_documents(
    spark, sample_dir, large_dir
):
    rules = learn_quality_rules(
        *(read_table(spark, sample_dir, n) for n in ("documents", "labels"))
    )
    positive_labels = read_table(spark, large_dir, "labels").where("quality = 1")
    long_docs = (
        read_table(spark, large_dir, "documents")
        .where("n_chars > 8000")
        .join(positive_labels, "doc_id")
    )
    assert (
        apply_quality_rules(long_docs, rules)
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        > 0.97
    )


def test_query_computes_stats_for_every_document(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    verdicts = rows(quality_verdicts(spark, corpus_dir))

    assert [row[:7] for row in verdicts] == sorted(
        (d["doc_id"], *brute_force_quality_stats(d["text"])) for d in docs
    )
    assert all(
        kept == (not failed and rule is None) for *_, failed, kept, rule in verdicts
    )
    assert any(rule and not failed for *_, failed, _, rule in verdicts)
