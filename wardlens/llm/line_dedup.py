"""Removing the lines that repeat, or nearly repeat, an earlier line. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.edit_join import (
    MAX_BUCKET_LINES,
    find_near_duplicate_lines,
    with_probes,
)
from wardlens.llm.expressions import has_word, let
from wardlens.llm.frames import (
    pack_row_struct,
    join_skewed_groups,
    hint_shuffle_hash,
    materialize,
    unpack_row_struct,
)

MAX_EDITS = 2

# A few edits turn a short line into an unrelated one, so shorter lines must repeat exactly.
MIN_FUZZY_LENGTH = 32


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
    bucket_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Remove each line that has an equal or close line before it, anywhere in the corpus.

    Lines end at line feeds, and are ordered by ``doc_id`` and then by position. Two are close if
    both have ``min_fuzzy_length`` characters and at most ``max_edits`` insertions, deletions or
    substitutions separate them. The earlier line counts even if it is removed itself.

    A first pass shuffles only the hashes of segments. It leaves the *suspects*, the lines that
    share a segment with another, and only their texts take part in the edit join.

    Returns a row per input row, with the new ``text`` and ``removed_lines``, their positions from
    0. The latter replaces any column of that name.

    Blank lines always stay. A null text stays null, and a text that loses every line becomes
    empty. Rows without an id are left as they are and affect no others. Rows that share an id are
    one document, whose line stays in all of them if it stays in one. An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text").dropna()
    suspects = materialize(
        _find_candidate_positions(texts, max_edits, min_fuzzy_length), "suspects"
    )
    firsts = materialize(_find_first_occurrences(texts, suspects), "first-lines")
    fuzzy = firsts.filter(F.length("line") >= min_fuzzy_length)
    staying = (
        firsts.join(
            find_near_duplicate_lines(fuzzy, max_edits, bucket_lines),
            "place",
            "left_anti",
        )
        .groupBy("place.doc_id")
        .agg(F.collect_list("place.position").alias("staying"))
    )
    removed = F.coalesce(F.array_except("positions", "staying"), "positions")
    removals = suspects.join(staying, "doc_id", "left").select(
        "doc_id", F.sort_array(removed).alias("removed")
    )
    removals = materialize(removals.filter(F.size("removed") > 0), "removed-lines")

    text = F.col("row.text")
    removed = F.col("removed")
    results = {
        "text": F.when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
    }
    return unpack_row_struct(
        pack_row_struct(docs, "doc_id").join(
            hint_shuffle_hash(removals), "doc_id", "left"
        ),
        results,
    )


def _find_candidate_positions(
    texts: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    line = F.col("line")
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines = lines.filter(has_word(line)).withColumn(
        "is_fuzzy", F.length(line) >= min_fuzzy_length
    )
    # A line that must repeat exactly has a single segment: all of it.
    key = F.when(F.col("is_fuzzy"), F.col("key")).otherwise(F.xxhash64(line))
    entries = (
        with_probes(lines, "line", max_edits)
        .filter(F.col("is_fuzzy") | (F.col("own") & (F.col("segment") == 0)))
        .select("doc_id", "position", key.alias("key"))
    )
    entries = materialize(entries, "segment-keys")

    shared = entries.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    suspects = join_skewed_groups(entries, materialize(shared, "shared-keys"), ["key"])
    # A document's suspects lie in as many tasks, so collecting before the shuffle saves nothing.
    by_document = suspects.repartition("doc_id").select("doc_id", "position").distinct()
    return by_document.groupBy("doc_id").agg(
        F.collect_list("position").alias("positions")
    )


def _find_first_occurrences(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    def picked(lines: Column) -> Column:
        return F.transform(
            "positions",
            lambda at: F.struct(at.alias("position"), F.get(lines, at).alias("line")),
        )

    lines = texts.join(hint_shuffle_hash(suspects), "doc_id").select(
        "doc_id", F.inline(let(F.split("text", "\n"), picked))
    )
    first_place = F.min(F.struct("doc_id", "position")).alias("place")
    return lines.filter(has_word(F.col("line"))).groupBy("line").agg(first_place)


def _remove_lines(text: Column, positions: Column) -> Column:
    def rejoined(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(staying, lambda at: F.get(lines, at)), "\n")

    return let(F.split(text, "\n"), rejoined)
