"""Score documents for toxicity and flag them using per-language thresholds."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.convnet import TextNetwork, train_network
from wardlens.llm.frames import materialize
from wardlens.llm.labelled import get_valid_labels, sample_labelled_docs
from wardlens.llm.words import apply_text_udf
from wardlens.operators.joins import join_lookup

# The network is trained on a random sample of untruncated labelled texts within both limits.
MAX_TRAINING_ROWS = 12_000
MAX_TRAINING_BYTES = 32 << 20

# One in this many labelled documents is held out from training for threshold calibration.
CALIBRATION_FOLDS = 8

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
MIN_TOXIC_PER_LANGUAGE = 5


def detect_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> DataFrame:
    """Train on the ``toxic`` column of ``labels``, then score and flag every document.

    Returns one row per input row: ``doc_id``, ``lang``, ``score`` (0 to 1, based only on the full
    text), the language's ``threshold``, and ``flagged`` (``score >= threshold``).
    Other columns are ignored.

    Null text is scored as empty, and a null ``lang`` is its own language. Null and conflicting
    labels are ignored. Without examples of both classes, all texts get the same score, which is
    below 0.5 unless toxic examples were given. Documents are deduplicated for training. Empty
    input returns no rows.
    """
    valid_labels = get_valid_labels(labels, "toxic")
    is_holdout = (
        F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(CALIBRATION_FOLDS))
        == 0
    )
    network = fit_toxicity(docs, valid_labels.filter(~is_holdout), max_rows, max_bytes)
    scored = score_toxicity(docs, network).select(
        "doc_id", F.struct("lang").alias("key"), "score"
    )
    scored = materialize(scored, "toxicity-scores")

    thresholds = calibrate_thresholds(
        scored.join(valid_labels.filter(is_holdout), "doc_id")
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return join_lookup(
        scored, materialize(thresholds, "toxicity-thresholds"), ["key"]
    ).select(
        "doc_id",
        "key.lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextNetwork:
    """Fit the network on a bounded sample of the documents that have a ``label`` in ``labels``."""
    sample = sample_labelled_docs(docs, labels, max_rows).withColumn(
        "bytes", F.octet_length("text")
    )
    sample = materialize(sample.filter(F.col("bytes") <= max_bytes), "toxicity-sample")
    sizes = sample.select("draw", "bytes").toArrow().sort_by("draw")
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    if len(over_budget):
        sample = sample.filter(F.col("draw") < int(over_budget[0]))
    examples = sample.toArrow().sort_by("draw")
    return train_network(examples["text"], examples["label"].to_numpy())


def score_toxicity(docs: DataFrame, network: TextNetwork) -> DataFrame:
    """Add or replace ``score``. The network's size is bounded by that of its training sample."""
    broadcast = docs.sparkSession.sparkContext.broadcast(vars(network))
    score = apply_text_udf(
        lambda texts: {"score": TextNetwork(**broadcast.value).score(texts)},
        "score double",
    )
    return docs.withColumn("score", score["score"])


def calibrate_thresholds(examples: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximizes F1 against ``label`` for each ``key``.

    Ties go to the threshold nearest the default. Keys with too few toxic examples are omitted.
    """
    counts = examples.groupBy(
        "key", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(F.count_if("label").alias("toxic"), F.count("*").alias("rows"))
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    f1 = (
        2
        * F.sum(is_flagged * F.col("toxic"))
        / F.greatest(F.sum(is_flagged * F.col("rows")) + F.sum("toxic"), F.lit(1))
    )
    threshold = F.col("cut") / THRESHOLD_STEPS
    sort_key = F.struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    return (
        counts.withColumn("cut", cutoffs)
        .groupBy("key", "cut")
        .agg(f1.alias("f1"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= MIN_TOXIC_PER_LANGUAGE)
        .groupBy("key")
        .agg(F.max_by(threshold, sort_key).alias("threshold"))
    )
