"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the documents schema.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.expressions import has_word
from wardlens.llm.frames import dropping_shuffle_files, read_table
from wardlens.llm.line_dedup import dedup_lines
from wardlens.llm.mixing import character_count, mix_sources, tempered_weights
from wardlens.llm.near_dedup import drop_near_duplicates
from wardlens.llm.packing import pack_pieces, count_packing_groups
from wardlens.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardlens.llm.tokens import tokenize_pieces
from wardlens.sources import filesystem
from wardlens.sources.scratch import scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents that fail the fixed rules or those learned from ``labels``."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_select_with_row_struct(docs, "text"), rules)
        .filter("kept")
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that have no words left as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    is_unchanged = F.size("removed_lines") == 0
    document = F.col("document")
    n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(F.length("text"))
    updated_doc = document.withField("text", F.col("text")).withField(
        "n_chars", n_chars
    )
    return (
        dedup_lines(_select_with_row_struct(docs, "doc_id", "text"))
        .filter(is_unchanged | has_word(F.col("text")))
        .select(updated_doc.alias("document"))
        .select("document.*")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, plus all rows with a null ID."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighted by the square root of their size. Copies keep their ``doc_id``."""
    projected_df = _select_with_row_struct(docs, "doc_id", "text", "source", "n_chars")
    return mix_sources(projected_df, tempered_weights(), character_count()).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, including duplicates, with token IDs and position."""
    return pack_pieces(tokenize_pieces(docs), count_packing_groups(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows.

    Each stage is checkpointed to Parquet and read back by the next, so losing an executor never
    recomputes an earlier stage. A stage's intermediate tables are released after the write.

    By default, checkpoints stay in the shared scratch directory until the application ends. If
    ``work_dir`` is given, they persist there instead and later runs skip completed stages. Each
    input therefore needs its own ``work_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_dir or scratch_dir(spark, "pipeline")
    for stage_name, stage_fn in STAGES:
        attempt_dir = _find_completed_attempt(spark, f"{work_dir}/{stage_name}")
        if attempt_dir is None:
            attempt_dir = f"{work_dir}/{stage_name}/{uuid4().hex}"
            with scratch_scope(spark), dropping_shuffle_files(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(f"{attempt_dir}/rows")
            filesystem.touch(spark, f"{attempt_dir}/finished")
        docs = spark.read.parquet(f"{attempt_dir}/rows")
    return docs


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Return the directory of a completed stage attempt, or None if there is none.

    Each attempt writes to a new directory, so partial output is never read or overwritten.
    """
    attempts = (
        f"{stage_dir}/{name}" for name in filesystem.list_names(spark, stage_dir)
    )
    return next(
        (path for path in attempts if filesystem.exists(spark, f"{path}/finished")),
        None,
    )


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator output can't overwrite it."""
    return docs.select(F.struct("*").alias("document"), *columns)
