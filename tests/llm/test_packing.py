import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm.corpus import documents, make_docs_with_ids
from wardlens.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_pieces,
    count_packing_groups,
)
from wardlens.llm.queries import packed_pieces
from wardlens.llm.tokens import TextEncoder, tokenize_pieces


def load(name="word_bpe_49k.json"):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    return load(request.param), TextEncoder(load(request.param))


FRAGMENTS = st.sampled_from(
    [*" \n\t.,' ́\x85\x1cİ\u0958Σ1", "word", "'s", "<|endoftext|>"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, caching_encoder = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = caching_encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def generate_rare_words(seed, count):
    """Return `count` random eight-letter words separated by spaces."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count))


def test_word_cache_has_low_memory_overhead():
    encoder = TextEncoder(load())
    texts = pa.array([generate_rare_words(0, 10_000)])
    encoder.encode(pa.array(["Loads what is loaded on first use."]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 60 * 10_000


def test_cache_eviction_bounds_memory_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("wardlens.llm.tokens._MEMORY_BYTES", 50_000)
    monkeypatch.setattr("wardlens.llm.tokens.SLICE_BYTES", 15_000)
    tokenizer = load()
    encoder = TextEncoder(load())
    baseline_bytes = pa.total_allocated_bytes()
    for seed in [*range(12), 11, 0]:
        text = f"The {generate_rare_words(seed, 250)}, again."
        ids = encoder.encode(pa.array([text]))[0].tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert pa.total_allocated_bytes() - baseline_bytes < 55_000


@pytest.mark.parametrize("open_early", [False, True])
def test_each_placement_minimises_sum_of_squares(open_early):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, sequences, gaps = random.Random(0), OpenSequences(20, open_early), []
    for length in rng.choices(range(1, 21), k=300):
        candidates = [
            [*gaps[:i], g - length, *gaps[i + 1 :]]
            for i, g in enumerate(gaps)
            if g >= length
        ]
        if open_early or not candidates:
            candidates.append([*gaps, 20 - length])

        sequence_index, offset = sequences.place(length)
        gaps += [20] * (sequence_index == len(gaps))
        assert offset == 20 - gaps[sequence_index]
        gaps[sequence_index] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )
    with pytest.raises(ValueError):
        sequences.place(21)


def test_sequences_contain_all_pieces_of_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (None, "a b c d"),
        (4, "a " * 9000),
    ]
    docs = make_docs_with_ids(spark, edge_cases).withColumn("length", F.lit("mine"))
    pieces = tokenize_pieces(docs, piece_tokens=4).withColumn("offset", F.lit("mine"))
    packed = pack_pieces(pieces, groups=2, capacity=4)

    short_doc_pieces = packed.filter("doc_id IS DISTINCT FROM 4")
    assert rows(short_doc_pieces, "doc_id", "piece", "start", "length") == [
        *[(None, 0, 0, 4), (None, 1, 4, 1), (1, 0, 0, 1), (2, 0, 0, 1)],
        *[(3, 0, 0, 4)] * 2,
    ]
    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    assert sum(map(len, sequences.values())) == 4 * (1 + 1 + 4 + 4 + 5 + 9001)
    for piece in packed.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


@pytest.fixture
def packed_range(spark):
    columns = [
        "id AS doc_id",
        "0 AS piece",
        "id % 7 + 1 AS length",
        "binary(string(id)) AS ids",
    ]
    return pack_pieces(spark.range(60).selectExpr(*columns), groups=2, capacity=10)


def test_packing_sends_only_length_column_to_python(packed_range, capsys):
    packed_range.explain()
    udf_calls = re.findall(
        r"(?:InArrow|EvalPython) \[?\w+\((.*?)\)", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", arguments) for arguments in udf_calls] == [["length"]]


def test_downstream_filter_preserves_piece_offsets(packed_range):
    expected = [
        row for row in rows(packed_range, "doc_id", "offset") if row[0] % 7 == 0
    ]
    assert rows(packed_range.filter("doc_id % 7 = 0"), "doc_id", "offset") == expected


def test_empty_table(spark):
    docs = documents(spark, [])
    assert pack_pieces(tokenize_pieces(docs), count_packing_groups(docs)).count() == 0


def test_group_count_exceeds_shuffle_partitions_to_respect_max_documents(spark):
    assert count_packing_groups(spark.range(40_000)) == 3
    assert count_packing_groups(spark.range(1_000_000), max_documents=1000) == 1000


def test_query_packs_all_tokens_contiguously_and_near_optimally(spark, corpus_dir):
    tokenizer, expected = load(), []
    for doc in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = np.array(ids[start : start + 2048], "<u4")
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )

    packed = rows(packed_pieces(spark, corpus_dir))
    sequence_lengths = defaultdict(int)
    assert [row[:5] for row in packed] == sorted(expected)
    for *_, length, _, sequence_id, offset in sorted(packed, key=lambda row: row[6]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1
