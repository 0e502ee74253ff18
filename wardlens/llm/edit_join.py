"""Similarity self-join of lines by edit distance, using a segment index.

Each line is split into ``max_edits + 1`` segments, so any near-duplicate contains at least one of
them unchanged, at nearly the same offset. See Li, Deng, Wang and Feng, "Pass-Join: a
partition-based method for similarity joins", VLDB 2011.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.edit_distance import (
    banded_edit_distance,
    common_prefix_length,
    ngram_parity_sketch,
)
from wardlens.llm.frames import join_skewed_groups, materialize
from wardlens.llm.pivot_keys import choose_pivots, pivot_keys
from wardlens.operators.joins import flag_orphans

# Segment widths for full lines are a multiple of this many characters, so lines of similar length
# usually share one index and a line needs 5 probes for two edits instead of 19.
SEGMENT_GRANULARITY = 10

# Buckets with more indexed lines than this are split again on the text their lines don't share.
MAX_BUCKET_LINES = 1024
MAX_REBUCKET_ROUNDS = 4

# Shuffling and sketching an entry costs about as much as comparing it with this many full buckets.
_ENTRY_COST = 8

# In buckets above this size, candidates are prefiltered by their n-gram parity sketches.
_SKETCH_BUCKET_THRESHOLD = 8
_NGRAM_SIZES = (1, 2, 3)


def with_probes(
    rows: DataFrame, text: str, max_edits: int, grain: int = SEGMENT_GRANULARITY
) -> DataFrame:
    """Explode each row into the substrings of ``text`` that could be segments of a near-duplicate.

    Adds the candidate ``segment`` number, its 0-based ``start``, ``width`` and index ``key``, and
    ``own``, which flags the text's own segments. Each width has a separate index, and a text probes
    the indexes for all lengths within ``max_edits`` of its own. Segments are positioned relative to
    the nearer end of the text. If the i-th from that end is the unchanged one, at most i preceding
    edits need to be considered, which bounds its shift.
    """
    chars_per_grain = (max_edits + 1) * grain
    length, width = F.col("_length"), F.col("width")

    def segment_width(text_length: Column) -> Column:
        return F.floor(text_length / chars_per_grain).cast("int") * grain

    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("_shift"))
        for segment in range(max_edits + 1)
        for max_shift in [min(segment, max_edits - segment)]
        for shift in range(-max_shift, max_shift + 1)
    ]
    min_width = segment_width(F.greatest(length - max_edits, F.lit(0)))
    widths = F.sequence(min_width, segment_width(length + max_edits), F.lit(grain))
    segment, shift = F.col("segment"), F.col("_shift")
    right_aligned_start = length - (max_edits + 1 - segment) * width
    start = (
        F.when(2 * segment <= max_edits, segment * width).otherwise(right_aligned_start)
        + shift
    )
    # UTF-32 uses four bytes per character, so a substring can be located without scanning the text.
    substring = F.substr("_utf32", 4 * F.col("start") + 1, 4 * width)
    return (
        rows.withColumn("_utf32", F.encode(text, "UTF-32"))
        .withColumn("_length", F.shiftright(F.length("_utf32"), 2))
        .withColumn("width", F.explode(widths))
        .select("*", F.inline(F.array(*segment_shifts)))
        .withColumn("start", F.greatest(start, F.lit(0)))
        .withColumn("key", F.xxhash64(width, segment, substring))
        .withColumn("own", (shift == 0) & (width == segment_width(length)))
        .drop("_utf32", "_length", "_shift")
    )


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    bucket_lines: int = MAX_BUCKET_LINES,
    max_recuts: int = MAX_REBUCKET_ROUNDS,
) -> DataFrame:
    """Return the ``place`` of each ``line`` within ``max_edits`` of one with a smaller ``place``.

    Lines are bucketed by segment. In an oversized bucket, that segment and the common prefix and
    suffix are stripped, which doesn't increase edit distances, and the remainder is segmented
    again. If that doesn't reduce the cost, the lines are variants of a single pivot line and are
    bucketed by how they differ from it. Buckets still oversized after ``max_recuts`` rounds are
    compared in tiles. Neither ``bucket_lines`` nor ``max_recuts`` affects the result. Pairs are
    never materialized: the search for each line stops at its first match.
    """
    members = lines.select(
        F.col("place").alias("member"),
        "place",
        F.col("line").alias("rest"),
        F.lit(0).cast("long").alias("bucket"),
        F.lit(True).alias("indexed"),
    )
    probes = _probe_by_segment(members, max_edits, SEGMENT_GRANULARITY)
    entries = _populate_buckets(_find_candidate_buckets(probes), probes, members)
    finalized_dfs = []
    is_oversized = F.col("n_indexed") > bucket_lines
    for _ in range(max_recuts):
        oversized_entries = entries.filter(is_oversized)
        if oversized_entries.isEmpty():
            break
        finalized_dfs.append(entries.filter(~is_oversized))
        entries = _split_oversized_buckets(oversized_entries, max_edits, bucket_lines)
    return _verify(
        reduce(DataFrame.union, finalized_dfs, entries), lines, max_edits, bucket_lines
    )


def _split_oversized_buckets(
    oversized_entries: DataFrame, max_edits: int, bucket_lines: int
) -> DataFrame:
    members = _strip_common_affixes(oversized_entries)
    segment_probes = _probe_by_segment(members, max_edits, grain=1)
    buckets = _find_candidate_buckets(segment_probes)
    ineffective_splits = _find_ineffective_splits(
        oversized_entries, buckets, _ENTRY_COST * bucket_lines
    )
    if ineffective_splits.isEmpty():
        return _populate_buckets(buckets, segment_probes, members)

    flagged_members = flag_orphans(members, ineffective_splits, "bucket", "is_varied")
    segment_probes = _probe_by_segment(
        flagged_members.filter("is_varied"), max_edits, grain=1
    )
    pivot_probes = _probe_by_pivot(flagged_members.filter("NOT is_varied"), max_edits)
    probes = materialize(segment_probes.union(pivot_probes), "probes")
    return _populate_buckets(_find_candidate_buckets(probes), probes, members)


def _probe_by_segment(members: DataFrame, max_edits: int, grain: int) -> DataFrame:
    return _assign_buckets(with_probes(members, "rest", max_edits, grain))


def _probe_by_pivot(members: DataFrame, max_edits: int) -> DataFrame:
    pivots = materialize(choose_pivots(members, "bucket", "rest"), "pivots")
    keys = F.explode(pivot_keys(F.col("rest"), F.col("pivot"), max_edits))
    probes = join_skewed_groups(members, pivots, ["bucket"]).withColumn("key", keys)
    empty_segment_cols = {"start": F.lit(0), "width": F.lit(0), "own": F.lit(True)}
    return _assign_buckets(probes.withColumns(empty_segment_cols))


def _assign_buckets(probes: DataFrame) -> DataFrame:
    return probes.select(
        "member",
        "place",
        "start",
        "width",
        F.col("bucket").alias("parent"),
        F.xxhash64("bucket", "key").alias("bucket"),
        (F.col("indexed") & F.col("own")).alias("indexed"),
    )


def _find_candidate_buckets(probes: DataFrame) -> DataFrame:
    """Return the buckets in which at least one line comes after an indexed line."""
    first_indexed = F.min(F.when(F.col("indexed"), F.col("place")))
    buckets = probes.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.count_if("indexed").alias("n_indexed"),
        F.max("parent").alias("parent"),
        (first_indexed < F.max("place")).alias("is_live"),
    )
    return materialize(buckets.filter("is_live").drop("is_live"), "segment-buckets")


def _populate_buckets(
    buckets: DataFrame, probes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return bucket entries with their text, joined last because most probes match no bucket."""
    entries = join_skewed_groups(
        probes.drop("place", "parent"), buckets.drop("parent"), ["bucket"]
    )
    texts = members.select("member", "place", "rest")
    entries_with_text = texts.join(entries.hint("shuffle_hash"), "member").withColumn(
        "rest", F.overlay("rest", F.lit(""), F.col("start") + 1, "width")
    )
    return materialize(
        entries_with_text.drop("member", "start", "width"), "segment-entries"
    )


def _find_ineffective_splits(
    parents: DataFrame, children: DataFrame, entry_cost: int
) -> DataFrame:
    """Return the parent buckets whose estimated cost would increase if they were split."""
    cost = F.col("size").cast("double") * (F.col("n_indexed") + entry_cost)
    parent_costs = parents.groupBy("bucket").agg(F.max(cost).alias("before"))
    child_costs = children.groupBy(F.col("parent").alias("bucket")).agg(
        F.sum(cost).alias("after")
    )
    return materialize(
        parent_costs.join(child_costs, "bucket")
        .filter("after > before")
        .select("bucket"),
        "futile",
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    def prefix_length(pair: Column) -> Column:
        return common_prefix_length(pair[0], pair[1])

    remainder = F.col("rest")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min(F.length(remainder)).alias("shortest"),
        F.array(F.min(remainder), F.max(remainder)).alias("forwards"),
        F.array(F.min(F.reverse(remainder)), F.max(F.reverse(remainder))).alias(
            "backwards"
        ),
    )
    affix_lengths = bucket_stats.withColumn(
        "head", prefix_length(F.col("forwards"))
    ).select(
        "bucket",
        "size",
        "head",
        F.least(
            prefix_length(F.col("backwards")), F.col("shortest") - F.col("head")
        ).alias("tail"),
    )
    stripped_text = F.substr(
        remainder,
        F.col("head") + 1,
        F.length(remainder) - F.col("head") - F.col("tail"),
    )
    members = entries.select("place", "rest", "bucket", "indexed")
    joined = join_skewed_groups(
        members, materialize(affix_lengths, "shared-ends"), ["bucket"]
    )
    stripped = (
        joined.withColumn("rest", stripped_text).select(*members.columns).distinct()
    )
    return materialize(
        stripped.withColumn("member", F.monotonically_increasing_id()), "recut-lines"
    )


def _verify(
    entries: DataFrame, lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Verify candidates by semi-joining each tile's probe lines to its indexed lines."""

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("place"), F.ceil(F.col(count_col) / tile_lines))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count_col) / tile_lines) - 1)
        )

    memberships = entries.groupBy("place").agg(
        F.collect_set(F.struct("bucket", "size", "n_indexed", "indexed")).alias(
            "tickets"
        ),
        F.max("size").alias("size"),
    )
    sketches = {
        f"parities_{n}": ngram_parity_sketch(F.col("line"), n) for n in _NGRAM_SIZES
    }
    needs_sketch = F.col("size") > _SKETCH_BUCKET_THRESHOLD
    line_features = lines.join(memberships.hint("shuffle_hash"), "place").select(
        "place",
        "line",
        "tickets",
        F.length("line").alias("length"),
        *[
            F.when(needs_sketch, sketch).alias(name)
            for name, sketch in sketches.items()
        ],
    )
    entries = materialize(line_features, "compared-lines").select(
        "*", F.inline("tickets")
    )
    compare_cols = ["bucket", "place", "line", "length"]
    compare_cols += [
        F.when(needs_sketch, F.col(name)).otherwise(0).alias(name) for name in sketches
    ]
    probe_side = entries.select(
        *compare_cols,
        assign_tile("size").alias("tile_row"),
        explode_tiles("n_indexed").alias("tile_column"),
    )
    index_side = entries.filter("indexed").select(
        *compare_cols,
        explode_tiles("size").alias("tile_row"),
        assign_tile("n_indexed").alias("tile_column"),
    )
    index_side = index_side.toDF(*(f"other_{name}" for name in index_side.columns))

    def other_col(name: str) -> Column:
        return F.col(f"other_{name}")

    is_candidate = F.abs(F.col("length") - other_col("length")) <= max_edits
    for name, n in zip(sketches, _NGRAM_SIZES, strict=True):
        is_candidate &= (
            F.bit_count(F.col(name).bitwiseXOR(other_col(name))) <= 2 * n * max_edits
        )
    is_candidate &= other_col("place") < F.col("place")
    distance = banded_edit_distance(F.col("line"), other_col("line"), max_edits)
    same_tile = [
        F.col(name) == other_col(name) for name in ("bucket", "tile_row", "tile_column")
    ]
    is_match = F.when(is_candidate, distance <= max_edits).otherwise(False)
    return (
        probe_side.join(index_side, [*same_tile, is_match], "left_semi")
        .select("place")
        .distinct()
    )
