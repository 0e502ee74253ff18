"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import documents, has_python_operator, make_docs_with_ids
from wardlens.llm.queries import secret_spans
from wardlens.llm.secret_scan import RULE_KINDS, peak_entropy, scan_secrets
from wardlens.llm.spans import redact

RANDOM_KEY = "q7Zp3Lx9Vb2Nw8Kd4Rt6Hy1Mc5"


def find_rule_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (m, 0)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *((m, 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *((m, 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    matches.sort(key=lambda entry: (entry[0].start(), entry[1]))
    return [(RULE_KINDS[rule_index], *match.span()) for match, rule_index in matches]


def scan_secret_spans(spark, texts, **options):
    scanned = scan_secrets(documents(spark, texts), **options)
    return [list(map(tuple, spans)) for _, spans in rows(scanned, "doc_id", "secrets")]


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaabbcdef", k=rng.randint(8, 60))) for _ in range(200)
    ]
    result = documents(spark, texts).select(
        "doc_id", peak_entropy(F.col("text"), "abcdef", 8)
    )
    expected = [
        max(entropy(text[i : i + 8]) for i in range(len(text) - 7)) for text in texts
    ]
    assert [bits for _, bits in rows(result)] == pytest.approx(expected, abs=1e-9)


def test_rules_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = ["token", "API_KEY", "Secret", "=", ": ", "'", " ", "😀", "\n"]
    fragments += ["AKIA", "B7" * 3, "0f" * 8]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rule_spans = [
        [s for s in spans if s[0] in RULE_KINDS]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert rule_spans == [find_rule_spans(text) for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(RULE_KINDS)


def test_entropy_scan_detects_keys_missed_by_rules(spark):
    texts = [
        f"😀 use {RANDOM_KEY}.",
        "9F3A07C5E1B8D2460F7A",
        "a" * 300 + RANDOM_KEY + "a" * 300,
        f"token={RANDOM_KEY}",
        "9F3A07C5E1B8D2460F7A-",
        "a1" * 15,
        "Thequickbrownfoxjumpsoverthelazydog",
    ]
    assert scan_secret_spans(spark, texts) == [
        [("entropy_base64", 6, 32)],
        [("entropy_hex", 0, 20)],
        [("hex", 0, 300), ("entropy_base64", 0, 626), ("hex", 324, 626)],
        [("assign", 0, 32), ("entropy_base64", 6, 32)],
        [("entropy_hex", 0, 20), ("entropy_base64", 0, 21)],
        [],
        [],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_rule_matches(spark):
    texts = [
        f"EXAMPLE{RANDOM_KEY}",
        f"sha512-{RANDOM_KEY}",
        "org/blog/2019/quick-waltz-of-nymphs",
        f"password=example{RANDOM_KEY}",
    ]
    assert scan_secret_spans(spark, texts) == [[], [], [], [("assign", 0, 42)]]
    assert all(scan_secret_spans(spark, texts, allow_list=()))


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"a token={'0f' * 16} b {RANDOM_KEY}", "clean", "", None]
    scanned = scan_secrets(documents(spark, texts))
    redacted = scanned.select("doc_id", redact(F.col("text"), F.col("secrets"), "*"))
    assert rows(redacted) == [(0, "a * b *"), (1, "clean"), (2, ""), (3, None)]


def test_handles_edge_case_rows_and_column_name_collision(spark):
    long_text = "token=abcdefgh " * 20_000
    docs = make_docs_with_ids(spark, [(None, None), (1, ""), (1, ""), (2, long_text)])
    scanned = scan_secrets(docs.withColumn("secrets", F.lit("mine")))

    assert rows(scanned, "doc_id", "secrets") == [
        (None, []),
        (1, []),
        (1, []),
        (2, find_rule_spans(long_text)),
    ]
    assert scan_secrets(documents(spark, [])).count() == 0


def test_query_summarises_spans(spark, corpus_dir):
    result = secret_spans(spark, corpus_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()

    assert len(rows_by_id) == len(docs) and not has_python_operator(result)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], find_rule_spans(doc["text"] or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
