"""Size-limited samples of labelled documents for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import text_or_empty


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label``, dropping null and conflicting labels."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    label_bounds = non_null_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_bounds.filter("label = top").drop("top")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``draw``, ``label`` and ``text``.

    Takes the documents with the smallest ``draw``, a hash of the id. Only the sampled ids are
    broadcast, so the text of unsampled documents is never shuffled.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
