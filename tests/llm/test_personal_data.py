"""All addresses, numbers and identifiers in this file are synthetic test data."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import documents, generate_words, make_docs_with_ids
from wardlens.llm.identifiers import RULE_KINDS, find_candidate_spans, find_rule_spans
from wardlens.llm.personal_data import find_personal_data
from wardlens.llm.queries import personal_data_spans


def brute_force_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_luhn_valid(value):
        doubled = [
            d * 2 if i % 2 else d for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(RULE_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_learned_identifiers(spark, texts, **options):
    doc_spans = rows(find_personal_data(documents(spark, texts), **options))
    return {
        texts[doc_id][start:end]
        for doc_id, spans in doc_spans
        for kind, start, end in spans
        if kind == "identifier"
    }


FRAGMENTS = [*"a@.+- (é0", "b.c", "@d.e", "1.", ".25", "256", "0.0."]
FRAGMENTS += ["4111 1111", "11111111", "+44"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == brute_force_pii_spans(text)


def test_long_runs_are_scanned_in_linear_time():
    for fragment in ("a", "1", "1.", "@", "a@", "+1 ", "-"):
        text = fragment * 300_000
        assert len(find_candidate_spans(text, find_rule_spans(text))) <= 1


@pytest.mark.usefixtures("no_broadcasts")
def test_bootstrapping_learns_identifiers_and_patterns_from_seeds(spark):
    rng = random.Random(0)
    phrases = [f"Contact: user{n}@example.org" for n in range(40)]
    phrases += [f"contact: ZX-90{n}" for n in range(6)]
    phrases += [f"ZX-90{n} is mine" for n in range(6)] + [
        "QQ/5551. is mine",
        "seen QQ/5551 again",
    ]
    # Negative cases: "the" mostly precedes non-seed words; "ticket" has only one distinct seed.
    phrases += [f"the 10.0.0.{n}" for n in range(9)] + ["the end"] * 50 + ["the A-4711"]
    phrases += ["ticket me@example.org"] * 30 + ["ticket T-1234", "ticket T-1235"]
    texts = [
        " ".join([*generate_words(rng, 3), phrase, *generate_words(rng, 3)])
        for phrase in phrases
    ]

    first_round = {f"ZX-90{n}" for n in range(6)}
    assert detect_learned_identifiers(spark, texts, rounds=1) == first_round
    assert detect_learned_identifiers(spark, texts) == first_round | {"QQ/5551"}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "word " * 300_000
    edge_cases = [
        (None, "😀 a@b.co"),
        (1, None),
        (2, ""),
        *[(3, "1.2.3.4")] * 2,
        (4, f"{long_text}a@b.co"),
    ]
    docs = make_docs_with_ids(spark, edge_cases).withColumns(
        {n: F.lit("mine") for n in ("spans", "row_id", "kind")}
    )
    assert rows(find_personal_data(docs)) == [
        *[(None, [("email", 2, 8)]), (1, []), (2, [])],
        *[(3, [("ip", 0, 7)])] * 2,
        (4, [("email", len(long_text), len(long_text) + 6)]),
    ]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_query_summarises_spans(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, corpus_dir).collect()
    }
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()

    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], brute_force_pii_spans(doc["text"] or "")
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULE_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans)
