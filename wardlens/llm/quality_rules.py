"""Document quality filtering with two fixed rules and a learned decision list."""

from collections.abc import Sequence
from string import ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.decision_list import Rule, first_matching_rule, learn_rules
from wardlens.llm.frames import pack_row_struct, unpack_row_struct
from wardlens.llm.labelled import get_valid_labels, sample_labelled_docs
from wardlens.llm.words import (
    Words,
    segment_count,
    apply_text_udf,
    split_words,
    segment_sum,
)

# Rules are learned from the statistics of at most this many labelled documents.
MAX_TRAINING_ROWS = 20_000

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_stops": ".?",
    "n_exclamations": "!",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_doubled_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_CHARACTERS,
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0.

    Null and conflicting labels are ignored, and duplicate documents count once. Returns no rules
    unless there are both positive and negative examples.
    """
    sample = sample_labelled_docs(docs, get_valid_labels(labels, "quality"), max_rows)
    with_counts = sample.select("draw", "label", text_counts().alias("counts"))
    features = [
        value.alias(name) for name, value in quality_features(F.col("counts")).items()
    ]
    examples = (
        with_counts.select("draw", "label", *features)
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    return learn_rules(
        examples.drop(columns=["draw", "label"]), ~examples["label"].to_numpy(bool)
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``COUNTS`` columns, ``base_failed``, ``rejected_by`` and ``kept`` without a shuffle.

    ``base_failed`` flags texts with fewer than 50 words, or with more than half their words in
    repeated trigrams. ``rejected_by`` is the first matching rule in ``rules``. A document is
    ``kept`` if neither applies. Existing columns with the same names are replaced.

    Each row is evaluated independently, regardless of its id. A null text is treated as empty and
    therefore fails. Empty input returns no rows.
    """
    counts = F.col("counts")
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    rejected_by = first_matching_rule(rules, quality_features(counts))
    output_columns = {
        **{name: counts[name] for name in COUNTS},
        "base_failed": base_failed,
        "rejected_by": rejected_by,
        "kept": ~base_failed & rejected_by.isNull(),
    }
    return unpack_row_struct(
        pack_row_struct(docs, text_counts().alias("counts")), output_columns
    )


def text_counts() -> Column:
    """Return a struct of the ``COUNTS`` statistics for the ``text`` column.

    ``word_chars`` counts code points in words. ``n_repeat_words`` counts words in a trigram that
    occurs more than once, and ``n_doubled_words`` counts words equal to the previous word. Blank
    lines are ignored, and ``n_dup_lines`` counts lines equal to an earlier line.
    """
    return apply_text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )


def quality_features(counts: Column) -> dict[str, Column]:
    """Return the features available to rules: count ratios that are finite even for empty text."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "doubled_word_share": safe_ratio("n_doubled_words", "n_words"),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "exclamations_per_word": safe_ratio("n_exclamations", "n_words"),
        "stops_per_word": safe_ratio("n_stops", "n_words"),
        # The raw type-token ratio falls with length and would penalize long, high-quality texts.
        "vocabulary_growth": F.log(counts["n_distinct_words"] + 2)
        / F.log(counts["n_words"] + 2),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
    }


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    # Encode (document, word) pairs so that words from different documents never share a code.
    doc_word_codes = pd.factorize(words.owners() * len(words.vocabulary) + words.codes)[
        0
    ]
    is_first_occurrence = np.diff(np.maximum.accumulate(doc_word_codes), prepend=-1) > 0
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    encoded = texts.cast(pa.binary()).to_pylist()
    lines_per_doc = [list(filter(bytes.strip, text.split(b"\n"))) for text in encoded]
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sum(word_lengths[words.codes], words.bounds),
        "n_distinct_words": segment_count(is_first_occurrence, words.bounds),
        "n_repeat_words": segment_count(
            _in_repeated_window(words, doc_word_codes), words.bounds
        ),
        "n_doubled_words": segment_count(
            np.diff(doc_word_codes, prepend=-1) == 0, words.bounds
        ),
        "n_lines": np.array([len(lines) for lines in lines_per_doc]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc]
        ),
        **{
            name: histograms[:, list(characters.encode())].sum(axis=1)
            for name, characters in _COUNTED_CHARACTERS.items()
        },
    }


def _in_repeated_window(words: Words, doc_word_codes: np.ndarray) -> np.ndarray:
    doc_indices = words.owners()
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    bigrams = pd.factorize(
        doc_word_codes[starts] * vocab_size + words.codes[starts + 1]
    )[0]
    trigrams = pd.factorize(bigrams * vocab_size + words.codes[starts + 2])[0]
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered
