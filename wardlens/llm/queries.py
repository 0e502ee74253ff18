"""Queries that run each corpus operator with production settings on a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import identifiers, secret_scan
from wardlens.llm.exact_dedup import find_exact_duplicates, normalized_text
from wardlens.llm.frames import read_table
from wardlens.llm.line_dedup import dedup_lines
from wardlens.llm.mixing import character_count, mix_sources, tempered_weights
from wardlens.llm.near_dedup import find_near_duplicates
from wardlens.llm.packing import pack_pieces, count_packing_groups
from wardlens.llm.personal_data import find_personal_data
from wardlens.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wardlens.llm.spans import count_spans, format_spans
from wardlens.llm.tokens import tokenize_pieces
from wardlens.llm.toxicity import DEFAULT_THRESHOLD, detect_toxicity

# One in this many documents is held out of training so that the scores can be evaluated.
HOLD_OUT_FOLDS = 5


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents in random order, upsampling small sources and downsampling large ones."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_weights(), amount=character_count())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, count_packing_groups(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of a line in an earlier document."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.5 and at its per-language threshold."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0
    )
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return detect_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the rule matches."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", *_span_summary(F.col("spans"), identifiers.RULE_KINDS)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical copy's id and the SHA-256 of its normalised text."""
    docs = read_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    dedup_results = find_exact_duplicates(hashed_docs)
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and any learned rule that rejects it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 0.8 similarity over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likely credentials, with counts and a digest of the rule matches."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_span_summary(F.col("secrets"), secret_scan.RULE_KINDS)
    )


def _span_summary(spans: Column, rule_kinds: tuple[str, ...]) -> list[Column]:
    rule_spans = F.filter(spans, lambda span: span["kind"].isin(*rule_kinds))
    return [
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in rule_kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
