"""The "toxic" words in this file are nonsense words used as synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import generate_words
from wardlens.llm.convnet import TextNetwork, hash_words, train_network
from wardlens.llm.queries import toxicity_scores
from wardlens.llm.toxicity import calibrate_thresholds, detect_toxicity
from wardlens.sources.tables import literal_table

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, toxic int"


def examples(rng, count):
    labels = np.array([rng.random() < 0.2 for _ in range(count)])
    texts = []
    for is_toxic in labels:
        words = generate_words(rng, 40)
        words[rng.randrange(40)] = (
            rng.choice(["Grawlix!", "jarns", "quimp,"]) if is_toxic else "ok"
        )
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def network():
    texts, labels = examples(random.Random(0), 500)
    return train_network(pa.chunked_array([texts]), labels)


def test_network_classifies_unseen_texts_without_truncation(network):
    rng = random.Random(1)
    texts, labels = examples(rng, 300)
    assert np.array_equal(network.score(pa.array(texts)) >= 0.5, labels)

    long_text = " ".join(generate_words(rng, 100_000))
    assert (
        network.score(pa.array([long_text, f"{long_text} jarns", ""])) >= 0.5
    ).tolist() == [0, 1, 0]


def test_gradients_match_finite_differences(network):
    texts, labels = examples(random.Random(2), 8)
    texts, labels = pa.array(texts), ~labels
    rng, weights = np.random.default_rng(0), vars(network).copy()
    for name in weights.keys() - {"buckets"}:
        noise = rng.normal(0, 0.1, weights[name].shape)
        weights[name] = weights[name] + noise * (weights[name] != 0)
    network = TextNetwork(**weights)

    buckets, codes = hash_words(texts)
    gradients, embedding_rows, embedding_grads = network.gradients(
        [network.rows_of(buckets)[c] for c in codes], labels
    )
    gradients["embeddings"] = np.zeros_like(network.embeddings)
    np.add.at(gradients["embeddings"], embedding_rows, embedding_grads)
    for name, gradient in gradients.items():
        direction = rng.normal(0, 1e-7, gradient.shape) * (weights[name] != 0)
        losses = []
        for sign in (1, -1):
            scores = TextNetwork(
                **weights | {name: weights[name] + sign * direction}
            ).score(texts)
            losses.append(-np.log(np.where(labels, scores, 1 - scores)).mean())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_calibrates_thresholds_per_language(spark):
    scores = {"low": (0.105, 0.305), "high": (0.705, 0.905), None: (0.2, 0.8)}
    samples = [
        (k, s, s == pair[1])
        for k, pair in scores.items()
        for s in pair
        for _ in range(5)
    ]
    samples = literal_table(
        spark,
        [*samples, ("rare", 0.1, True)],
        "key string, score double, label boolean",
    )
    assert rows(calibrate_thresholds(samples)) == [
        (None, 0.5),
        ("high", 0.71),
        ("low", 0.3),
    ]


def test_handles_edge_case_rows_column_name_collisions_and_small_sample(spark):
    texts, is_toxic = examples(random.Random(3), 600)
    docs = [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    docs += [docs[0], (None, "jarns", None), (1000, None, None), (1001, "", "xx")]
    docs = literal_table(spark, docs, DOCS).withColumns(
        {"score": F.lit("a"), "label": F.lit("b")}
    )
    labels = literal_table(
        spark, [*enumerate(map(int, is_toxic)), (1000, None), (None, 1)], LABELS
    )
    predictions = rows(
        detect_toxicity(docs, labels, max_bytes=100_000), "doc_id", "flagged", "score"
    )

    assert [row[1] for row in predictions] == [
        True,
        is_toxic[0],
        *is_toxic,
        False,
        False,
    ]
    assert predictions[-1][2] == predictions[-2][2]


def test_flags_nothing_without_toxic_examples(spark):
    docs = literal_table(spark, [(1, "a", "xx"), (2, "b", "xx")], DOCS)
    for labels in ([], [(1, 0), (2, 0)]):
        predictions = detect_toxicity(docs, literal_table(spark, labels, LABELS))
        assert rows(predictions, "flagged") == [(False,), (False,)]
    assert detect_toxicity(docs.limit(0), literal_table(spark, [], LABELS)).count() == 0


def test_query_is_accurate_without_leaking_held_out_labels(spark, large_dir, tmp_path):
    labels = pq.read_table(f"{large_dir}/labels.parquet")
    held_out = np.array(
        [zlib.crc32(b"%d" % n) % 5 == 0 for n in labels["doc_id"].to_pylist()]
    )
    flipped_labels = pc.if_else(
        held_out, pc.subtract(1, labels["toxic"]), labels["toxic"]
    )
    pq.write_table(
        pa.table({"doc_id": labels["doc_id"], "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scores = toxicity_scores(spark, str(tmp_path)).toPandas()
    eval_df = scores[scores.held_out].merge(labels.to_pandas())
    assert len(scores) == 10_000 and len(eval_df) == held_out.sum()
    assert scores.score.between(0, 1).all()
    true_positives = (eval_df.predicted & eval_df.toxic).sum()
    assert 2 * true_positives / (eval_df.predicted.sum() + eval_df.toxic.sum()) > 0.9
