"""Exact deduplication by most-significant-digit (MSD) radix partitioning of the text bytes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import WHITE_SPACE, text_or_empty
from wardlens.llm.frames import (
    pack_row_struct,
    join_skewed_groups,
    materialize,
    unpack_row_struct,
)

# Most texts differ early, and those that don't are usually duplicates. Chunks therefore start small
# and grow quickly, up to a size that is still reasonable for a shuffle key.
INITIAL_CHUNK_BYTES = 160
CHUNK_GROWTH_FACTOR = 32
MAX_CHUNK_BYTES = 1 << 20


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    # Single spaces are not matched, which avoids a replacement for nearly every word.
    whitespace_pattern = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))"
    return F.regexp_replace(text_or_empty(), whitespace_pattern, " ")


def find_exact_duplicates(
    docs: DataFrame, first_digit_bytes: int = INITIAL_CHUNK_BYTES
) -> DataFrame:
    """Group documents with identical normalized text and choose one to keep per group.

    All documents start in one group. Each pass splits every group on the next chunk of bytes and
    finalizes groups that have a single document or no bytes left. Only the unread bytes of the
    remaining groups go to the next pass. Equality is decided by the bytes, never by a hash.

    Returns one row per input row, with all input columns except ``text``, plus ``keep_id`` (the
    group's smallest id), ``group_size`` and ``kept``. These overwrite columns of the same names.

    Null and empty texts are equal. Duplicate rows are each counted, and every row whose id is
    ``keep_id`` is kept. Rows with a null id are kept only if every id in their group is null. Empty
    input returns no rows.
    """
    pending_df = pack_row_struct(
        docs, normalized_text().cast("binary").alias("unread")
    ).select(
        F.col("row").dropFields("text").alias("row"),
        F.lit(0).cast("long").alias("group"),
        "unread",
    )
    finalized_dfs, chunk_bytes = [], first_digit_bytes
    while True:
        split_df = materialize(_split_groups(pending_df, chunk_bytes), "radix-pass")
        finalized_dfs.append(
            split_df.filter(F.isnull("group")).select("row", "keep_id", "size")
        )
        pending_df = split_df.filter(F.isnotnull("group")).select(
            "row", "group", "unread"
        )
        if pending_df.isEmpty():
            break
        chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)

    is_kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    result_cols = {
        "keep_id": F.col("keep_id"),
        "group_size": F.col("size"),
        "kept": is_kept,
    }
    return unpack_row_struct(reduce(DataFrame.union, finalized_dfs), result_cols)


def _split_groups(pending_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Run one radix partitioning pass, setting ``group`` to null for finalized rows."""
    chunk = F.substring("unread", 1, chunk_bytes)
    chunked_df = pending_df.select(
        "row",
        "group",
        chunk.alias("digit"),
        F.substr("unread", F.lit(chunk_bytes + 1)).alias("unread"),
        # Compact hash key used to detect and salt skewed groups.
        F.xxhash64("group", chunk).alias("route"),
    )
    keys = ["route", "group", "digit"]
    candidate_groups = (
        chunked_df.groupBy(*keys)
        .agg(F.count("*").alias("size"), F.min("row.doc_id").alias("keep_id"))
        .filter("size > 1")
        .withColumn("subgroup", F.monotonically_increasing_id())
    )
    joined = join_skewed_groups(
        chunked_df, materialize(candidate_groups, "radix-groups"), keys, "left"
    )
    needs_next_pass = F.isnotnull("subgroup") & (F.length("digit") == chunk_bytes)
    return joined.select(
        "row",
        F.coalesce("keep_id", "row.doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("size"),
        F.when(needs_next_pass, F.col("subgroup")).alias("group"),
        F.when(needs_next_pass, F.col("unread")).alias("unread"),
    )
