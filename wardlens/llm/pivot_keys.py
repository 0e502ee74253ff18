"""Blocking keys for variants of the same line.

Segment keys cannot separate these variants, because nearly all of them share two segments. Instead,
each text is keyed by where and how it diverges from a *pivot*. Two texts that diverge differently
have their first mismatch at the divergence point, so one of their edits can be reverted there. See
Cole, Gottlieb and Lewenstein, "Dictionary matching and indexing with errors and don't cares",
STOC 2004.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.edit_distance import common_prefix_length
from wardlens.llm.expressions import let

# Prefixes are counted at lengths that grow by this factor.
_PREFIX_GROWTH = 1.15


def choose_pivots(texts: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return each group's ``size`` and ``pivot``: one of its texts with a long, frequent prefix.

    Any pivot produces correct keys. The longer the prefix it shares with most of the group, the
    more selective the keys are.
    """
    steps = F.sequence(F.lit(0), F.floor(F.log(_PREFIX_GROWTH, F.length(text_col) + 1)))
    lengths = F.transform(
        steps, lambda step: F.pow(_PREFIX_GROWTH, step).cast("int") - 1
    )
    text_hash = F.xxhash64(text_col).alias("holder")
    pivot_hashes = (
        texts.select(
            group_col,
            text_col,
            text_hash,
            F.explode(F.array_distinct(lengths)).alias("length"),
        )
        .groupBy(group_col, "length", F.xxhash64(F.left(text_col, "length")))
        .agg(F.count("*").alias("size"), F.min("holder").alias("holder"))
        .groupBy(group_col)
        .agg(
            F.max("size").alias("size"),
            F.max(F.struct(F.col("length") * F.log("size"), "holder"))["holder"].alias(
                "holder"
            ),
        )
    )
    pivots = texts.select(group_col, text_col, text_hash).join(
        pivot_hashes, [group_col, "holder"]
    )
    return pivots.groupBy(group_col, "size").agg(F.min(text_col).alias("pivot"))


def pivot_keys(text: Column, pivot: Column, max_edits: int) -> Column:
    """Return an array of string keys. Any two texts within ``max_edits`` edits share a key."""

    def edit_toward_pivot(variant: Column) -> Column:
        def edit_at_mismatch(prefix_len: Column) -> Column:
            pivot_prefix = F.left(pivot, prefix_len + 1)
            suffix = F.substr(variant, prefix_len + 2)
            substituted = F.concat(pivot_prefix, suffix)
            inserted = F.concat(pivot_prefix, F.substr(variant, prefix_len + 1))
            return F.array(
                variant,
                substituted,
                inserted,
                F.concat(F.left(variant, prefix_len), suffix),
            )

        return let(common_prefix_length(variant, pivot), edit_at_mismatch)

    def expand_variants(variants: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(variants, edit_toward_pivot)))

    def build_keys(variants: Column) -> Column:
        mismatch_prefixes = F.transform(
            variants, lambda v: F.left(v, common_prefix_length(v, pivot) + 1)
        )
        return F.array_union(mismatch_prefixes, expand_variants(variants))

    variants = F.array(text)
    for _ in range(max_edits - 1):
        variants = expand_variants(variants)
    return let(variants, build_keys)
