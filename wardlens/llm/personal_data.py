"""Detect personal data (PII) with rules, and bootstrap further identifiers from context patterns.

Rule matches are the *seeds*. A *pattern* is the word before a span, the two words before it, or the
two after it. Patterns and *instances* (distinct span values) form a bipartite graph over which
scores are propagated. See Agichtein and Gravano, "Snowball", ACM Digital Libraries, 2000.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import WHITE_SPACE, text_or_empty
from wardlens.llm.frames import join_skewed_groups, materialize
from wardlens.llm.identifiers import find_candidate_spans, find_rule_spans
from wardlens.llm.words import (
    combine_hashes,
    hash_strings,
    apply_text_udf,
    slice_by_bytes,
    split_words,
)
from wardlens.operators.joins import join_lookup

LEARNED_KIND = "identifier"

# A trusted pattern needs this many known instances, making up this fraction of its occurrences.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.5

# Each round moves one pattern further from the seeds, so it is less reliable than the previous one.
PROPAGATION_ROUNDS = 4

_MENTION_FIELDS = """
    mentions array<struct<kind: string, start: int, end: int, instance: binary,
                          patterns: array<bigint>>>
"""
_WORD = re.compile(f"[^{WHITE_SPACE}]+")

# Tasks count only patterns that pass a bitmap filter, fixed at 2 ** 24 bits for any pattern count.
_FILTER_MASK = (1 << 24) - 1

# A task flushes its partial counts once it holds more than this many patterns.
_COUNTS_PER_TASK = 1 << 19


def find_personal_data(
    docs: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    rounds: int = PROPAGATION_ROUNDS,
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` (``kind``, ``start``, ``end``) of each row.

    Spans of kind ``email``, ``ip``, ``card`` and ``phone`` come from rules, and ``identifier`` from
    trusted patterns; a learned value is then reported wherever it occurs. Spans are ordered by kind
    as listed, then by start. Offsets are zero-based code points with an exclusive end. Matched
    values are hashed before they leave the task.

    A null or empty text has no spans. Each input row produces one output row, even if its id is
    duplicated or null. A value that recurs with a pattern counts once towards its support. Other
    columns are ignored. Empty input returns no rows.
    """
    doc_mentions = docs.select(
        "doc_id",
        apply_text_udf(_find_mentions, _MENTION_FIELDS)["mentions"].alias("mentions"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    doc_mentions = materialize(doc_mentions, "mentions")
    mentions = doc_mentions.select("row_id", F.inline("mentions"))

    edges = _pattern_graph(docs, mentions, min_support, min_confidence)
    known_instances = _propagate_scores(edges, min_support, min_confidence, rounds)
    learned_spans = (
        join_lookup(
            mentions.filter(F.isnull("kind")), known_instances, ["instance"], "inner"
        )
        .select(
            "row_id",
            F.struct(F.lit(LEARNED_KIND).alias("kind"), "start", "end").alias("span"),
        )
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list("span")).alias("learned"))
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: mention.dropFields("instance", "patterns"),
    )
    spans = F.concat(rule_spans, F.coalesce("learned", F.array()))
    return doc_mentions.join(learned_spans, "row_id", "left").select(
        "doc_id", spans.alias("spans")
    )


def _pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Return edges (``pattern``, ``instance``, ``is_seed``, ``chances``) for viable patterns.

    A pattern is viable if it could meet the support and confidence thresholds. ``chances`` counts
    its occurrences around any word in the corpus, excluding repeats of the same instance. This
    distinguishes a specific pattern like "reach me at" from a generic one like "of the".
    """
    edges = (
        mentions.select(F.explode("patterns").alias("pattern"), "instance", "kind")
        .groupBy("pattern", "instance")
        .agg(F.count("*").alias("mentions"), (F.count("kind") > 0).alias("is_seed"))
    )
    edges = materialize(edges, "pattern-edges")
    candidate_patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("size"), F.sum("mentions").alias("all")
    )
    candidate_patterns = materialize(
        candidate_patterns.filter(F.col("size") >= min_support), "induced-patterns"
    )

    occurrences = F.greatest("uses", "all") - F.col("all") + F.col("size")
    viable_patterns = (
        candidate_patterns.join(
            _count_pattern_occurrences(docs, candidate_patterns), "pattern"
        )
        .select("pattern", "size", occurrences.alias("chances"))
        .filter(F.col("size") >= min_confidence * F.col("chances"))
    )
    graph = join_skewed_groups(
        edges, materialize(viable_patterns, "viable-patterns"), ["pattern"]
    )
    return materialize(
        graph.select("pattern", "instance", "is_seed", "chances"), "pattern-graph"
    )


def _propagate_scores(
    edges: DataFrame, min_support: int, min_confidence: float, rounds: int
) -> DataFrame:
    """Return ``instance`` and ``score`` for seeds and instances reached through trusted patterns.

    A pattern's confidence is the sum of its instance scores divided by ``chances``. Seeds score 1,
    and any other instance takes the highest confidence among its trusted patterns.
    """
    seeds = edges.filter("is_seed").select("instance", F.lit(1.0).alias("score"))
    known_instances = materialize(seeds.distinct(), "known-instances")
    total_score = known_instances.count()
    for _ in range(rounds if total_score else 0):
        trusted_patterns = (
            join_lookup(edges, known_instances, ["instance"])
            .groupBy("pattern")
            .agg(
                F.count("*").alias("size"),
                F.count("score").alias("support"),
                F.round(F.sum("score") / F.max("chances"), 9).alias("score"),
            )
            .filter(
                (F.col("support") >= min_support) & (F.col("score") >= min_confidence)
            )
        )
        trusted_edges = join_skewed_groups(
            edges, materialize(trusted_patterns, "trusted-patterns"), ["pattern"]
        )
        scores = seeds.union(trusted_edges.select("instance", "score")).groupBy(
            "instance"
        )
        known_instances = materialize(
            scores.agg(F.max("score").alias("score")), "known-instances"
        )
        total_score, previous_total = (
            known_instances.agg(F.sum("score")).first()[0],
            total_score,
        )
        if total_score - previous_total < 1e-3:
            break
    return known_instances


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's occurrences around any word. May include filter false positives."""
    bit_index = F.col("pattern").bitwiseAND(_FILTER_MASK)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_blocks = (
        patterns.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros((_FILTER_MASK + 1) // 64, np.int64)
    bitmap[bitmap_blocks[0].to_numpy()] = bitmap_blocks[1].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_counts: Counter[int] = Counter()
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                keys = _pattern_keys_per_word(batch["text"][chunk]).ravel()
                in_filter = (
                    broadcast_bitmap.value[(keys & _FILTER_MASK) >> 6] >> (keys & 63)
                    & 1
                )
                unique_keys, counts = np.unique(
                    keys[in_filter == 1], return_counts=True
                )
                pattern_counts.update(
                    dict(zip(unique_keys.tolist(), counts.tolist(), strict=True))
                )
                if len(pattern_counts) > _COUNTS_PER_TASK:
                    yield _flush_pattern_counts(pattern_counts)
        yield _flush_pattern_counts(pattern_counts)

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_patterns, "pattern bigint, uses bigint")
    return partial_counts.groupBy("pattern").agg(F.sum("uses").alias("uses"))


def _flush_pattern_counts(pattern_counts: Counter[int]) -> pa.RecordBatch:
    columns = [
        np.fromiter(values, np.int64)
        for values in (pattern_counts.keys(), pattern_counts.values())
    ]
    pattern_counts.clear()
    return pa.record_batch(columns, ["pattern", "uses"])


def _hash_context(words: pa.Array) -> np.ndarray:
    return hash_strings(pc.utf8_lower(words))


def _pattern_keys(before: list[np.ndarray], after: list[np.ndarray]) -> np.ndarray:
    """Build three pattern keys per position from the hashes of the two words on each side."""
    return np.stack(
        [before[1], combine_hashes(*before), ~combine_hashes(*after)], axis=1
    ).view(np.int64)


def _pattern_keys_per_word(texts: pa.Array) -> np.ndarray:
    """Return the pattern keys for every word, padding both ends of each text with empty words."""
    words = split_words(texts)
    positions = np.arange(len(words.codes)) + 2 * (words.owners() + 1)
    padded = np.repeat(
        _hash_context(pa.array([""])), len(positions) + 2 * (len(texts) + 1)
    )
    padded[positions] = _hash_context(words.vocabulary)[words.codes]
    before, after = (
        [padded[positions + k] for k in offsets] for offsets in ((-2, -1), (1, 2))
    )
    return _pattern_keys(before, after)


def _find_mentions(texts: pa.Array) -> dict[str, list]:
    mentions: list[list[dict]] = [[] for _ in range(len(texts))]
    contexts: list[str] = []
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row_index].as_py()
        spans = find_rule_spans(text)
        spans += find_candidate_spans(text, spans)
        words = list(_WORD.finditer(text)) if spans else []
        for kind, start, end in spans:
            start_word = bisect_right(words, start, key=re.Match.start) - 1
            end_word = bisect_left(words, end, key=re.Match.start)
            context_indices = (start_word - 2, start_word - 1, end_word, end_word + 1)
            contexts += [
                words[k][0] if 0 <= k < len(words) else "" for k in context_indices
            ]
            instance = xxhash.xxh3_128_digest(text[start:end].lower().encode())
            mentions[row_index].append(
                {"kind": kind, "start": start, "end": end, "instance": instance}
            )

    hashes = list(_hash_context(pa.array(contexts, pa.string())).reshape(-1, 4).T)
    keys = iter(_pattern_keys(hashes[:2], hashes[2:]).tolist())
    return {
        "mentions": [
            [{**mention, "patterns": next(keys)} for mention in row] for row in mentions
        ]
    }
