"""Detect credentials by regex and entropy, using only built-in functions and no shuffle."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import let, running_sums, text_or_empty

RULE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX_KEY = r"[0-9a-f]{32,}"


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and its entropy threshold, in bits per character over a sliding ``window``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Smallest alphabet first. A random window averages 3.3 bits in hex and 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", digits + "abcdefABCDEF", window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64", digits + ascii_letters + "+/_-", window=20, min_bits=3.8
    ),
)

# High-entropy false positives: placeholders, alphabet sequences, UUIDs, package integrity
# hashes, and paths or slugs made of words and numbers.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"^(?=.*[/_-].*[/_-])(?!.*([0-9][A-Za-z]|[a-z][A-Z]))",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, the spans (``kind``, ``start``, ``end``) of likely credentials in ``text``.

    Three regex rules match 8+ characters assigned to a name such as "password" (``assign``), a
    cloud access key (``access``) and 32+ lowercase hex digits (``hex``). In addition, a run of a
    class's characters containing a letter and a digit is reported if any window reaches the
    class's entropy threshold, unless it matches an ``allow_list`` pattern. Among runs with the same
    end offset, the longest is kept, under its first matching class. A regex rule may match the same
    string; the entropy span then distinguishes a real key from a word like "redacted".

    Offsets are 0-based code points with an exclusive end. Spans are sorted by start, then by kind
    in the order listed. Rows are scanned independently, regardless of id, and null or empty text
    has no spans. An existing ``secrets`` column is replaced. Empty input returns no rows.
    """
    kinds = [*RULE_KINDS, *(character_class.kind for character_class in classes)]
    text = text_or_empty()

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    has_assign_op = text.contains("=") | text.contains(":")
    entropy_spans = F.concat(
        *(_high_entropy_spans(text, c, allow_list) for c in classes)
    )
    spans = F.concat(
        _regex_spans(
            F.when(has_assign_op, text).otherwise(""),
            _ASSIGNMENT,
            "assign",
            has_long_value,
        ),
        _regex_spans(
            F.when(text.contains("AKIA"), text).otherwise(""), _ACCESS_KEY, "access"
        ),
        _regex_spans(text, _HEX_KEY, "hex"),
        _drop_contained_spans(entropy_spans, kinds),
    )
    return docs.withColumn("secrets", _sort_spans_by_start(spans, kinds))


def peak_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all full windows of ``text``.

    With counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. Each slide
    increments one count and decrements another, so only those two terms of the sum are updated.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    term_deltas = F.lit(
        [curr - prev for prev, curr in zip(terms, terms[1:], strict=False)]
    )

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, incoming: Column) -> Column:
            counts, index = state["counts"], state["at"]

            def update_state(outgoing: Column) -> Column:
                def update_count(count: Column, symbol: Column) -> Column:
                    incremented = count + (symbol == incoming).cast("int")
                    return incremented - (symbol == outgoing).cast("int")

                base_count = F.get(counts, incoming) - (outgoing == incoming).cast(
                    "int"
                )
                outgoing_delta = F.zeroifnull(
                    F.get(term_deltas, F.get(counts, outgoing) - 1)
                )
                total = state["total"] - outgoing_delta + F.get(term_deltas, base_count)
                min_total = F.when(index + 1 >= window, F.least(state["lowest"], total))
                return _window_state(
                    index + 1, F.transform(counts, update_count), total, min_total
                )

            return let(
                F.coalesce(F.get(symbols, index - window), F.lit(-1)), update_state
            )

        zero_counts = F.array_repeat(F.lit(0), len(alphabet))
        initial_state = _window_state(
            F.lit(0), zero_counts, F.lit(0.0), F.lit(None).cast("double")
        )
        return F.aggregate(symbols, initial_state, slide_window)["lowest"]

    symbols = F.transform(
        F.split(text, ""), lambda c: F.position(c, F.lit(alphabet)) - 1
    )
    return math.log2(window) - let(symbols, min_window_sum) / window


def _window_state(
    index: Column, counts: Column, total: Column, min_total: Column
) -> Column:
    return F.struct(
        index.alias("at"),
        counts.alias("counts"),
        total.alias("total"),
        min_total.alias("lowest"),
    )


def _high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_likely_secret(match: Column) -> Column:
        is_candidate = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
        for pattern in allow_list:
            is_candidate &= ~match.rlike(pattern)
        return F.when(
            is_candidate,
            peak_entropy(match, char_class.alphabet, char_class.window)
            >= char_class.min_bits,
        )

    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in char_class.alphabet)
    return _regex_spans(
        text, f"[{escaped}]{{{char_class.window},}}", char_class.kind, is_likely_secret
    )


def _regex_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return spans for the leftmost, non-overlapping regex matches that satisfy ``predicate``.

    Spark returns matches without offsets, so offsets are derived from the lengths of the matches
    and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            return F.when(
                predicate(match), _span(F.lit(kind), end - F.length(match), end)
            )

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(F.zip_with(matches, running_sums(strides), to_span))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def _sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda s: F.struct(F.array(*key(s)).alias("key"), s.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def _kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(kinds)), span["kind"]).cast("int")


def _sort_spans_by_start(spans: Column, kinds: Sequence[str]) -> Column:
    return _sort_spans_by(spans, lambda span: [span["start"], _kind_rank(span, kinds)])


def _drop_contained_spans(spans: Column, kinds: Sequence[str]) -> Column:
    def deduplicate(sorted_spans: Column) -> Column:
        def is_first_for_end(span: Column, index: Column) -> Column:
            return ~F.get(sorted_spans, index - 1)["end"].eqNullSafe(span["end"])

        return F.filter(sorted_spans, is_first_for_end)

    return let(
        _sort_spans_by(spans, lambda s: [s["end"], s["start"], _kind_rank(s, kinds)]),
        deduplicate,
    )
