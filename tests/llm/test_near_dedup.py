import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import documents, generate_words, make_docs_with_ids
from wardlens.llm import near_dedup
from wardlens.llm.bag_minhash import (
    build_shingle_bags,
    signatures,
    compute_pairwise_jaccard,
)
from wardlens.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from wardlens.llm.queries import near_duplicates


def bag(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(first, second):
    overlap = (first & second).total()
    return overlap / (first.total() + second.total() - overlap)


def brute_force_near_dedup(docs):
    """Cluster documents by the exact weighted Jaccard similarity of all pairs sharing a shingle."""
    bags = {doc_id: bag(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if b not in clusters[a] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(ids), doc_id == min(ids)) for doc_id, ids in clusters.items()
    )


def replace_random_words(rng, words, n_replacements):
    words = list(words)
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = str(rng.random())
    return words


@pytest.mark.parametrize(
    "first, second",
    [
        ([1] * 50, [1] * 30 + [0] * 20),
        ([3], [5]),
        ([1, 7, 100], [6, 2, 1000]),
        ([2] * 900, [3] * 900),
    ],
)
def test_minhash_estimates_weighted_jaccard_without_bias(first, second):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(40):
        hashes = np.sort(rng.integers(0, 2**64, len(first), np.uint64))
        minhashes = signatures([hashes.repeat(first), hashes.repeat(second)], 256)
        estimates.append((minhashes[0] == minhashes[1]).mean())
    exact = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.mean(estimates) == pytest.approx(exact, abs=0.015)
    assert np.std(estimates) == pytest.approx(
        (exact * (1 - exact) / 256) ** 0.5, rel=0.35
    )


def test_signatures_and_similarities_are_independent_of_batching():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("aAb", k=n_words))
        for n_words in (0, 1, 4, 5, 6, 40, 41, 3000)
    ]
    bags = build_shingle_bags(pa.array(texts), 5)

    assert np.array_equal(signatures(bags, 64), [signatures([b], 64)[0] for b in bags])
    assert compute_pairwise_jaccard(bags).tolist() == [
        [weighted_jaccard(bag(a), bag(b)) for b in texts] for a in texts
    ]


def test_similarity_uses_shingle_counts_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [words, words[:84], words[21:], list("abcdefg") * 3, list("abcdefg") * 9]
    result = find_near_duplicates(documents(spark, map(" ".join, texts)))
    assert [class_id for _, class_id, _ in rows(result)] == [0, 0, 2, 3, 4]


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_all_matches_when_skewed_buckets_are_split_into_blocks(spark):
    rng = random.Random(2)
    original = generate_words(rng, 120)
    chain = [generate_words(rng, 120)]
    texts = [original] * 100 + [
        replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[-60:]]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [" ".join(text) for text in rng.sample(texts + chain, len(texts + chain))]

    settings = NearDuplicateSettings(bands=64, band_values=4, block_documents=16)
    expected = brute_force_near_dedup(enumerate(texts))
    assert rows(find_near_duplicates(documents(spark, texts), settings)) == expected
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100


def test_common_passage_yields_few_candidates_without_missing_matches(
    spark, monkeypatch
):
    def compare_spy(candidates, settings):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, settings)

    rng = random.Random(3)
    candidate_counts = []
    original_compare = near_dedup._meet
    passage = generate_words(rng, 100)
    texts = [passage + [str(rng.random()) for _ in range(40)] for _ in range(400)]
    texts = [
        " ".join(text)
        for text in [*texts, *(replace_random_words(rng, t, 2) for t in texts[:5])]
    ]
    monkeypatch.setattr(near_dedup, "_meet", compare_spy)

    result = find_near_duplicates(
        documents(spark, texts), NearDuplicateSettings(block_documents=8)
    )
    assert rows(result) == brute_force_near_dedup(enumerate(texts))
    assert sum(candidate_counts) < 2 * len(texts)


def test_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(generate_words(random.Random(1), 150_000))
    edge_cases = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A  b"),
    ]
    docs = make_docs_with_ids(
        spark,
        [
            *edge_cases,
            (6, "a c"),
            (7, long_text),
            (7, long_text),
            (8, f"x {long_text}"),
        ],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("node", "kept", "signature")}
    )

    assert rows(find_near_duplicates(docs), "class_id", "doc_id") == [
        *[(None, None), (1, 1), (1, 2), (1, 3), (4, 4), (4, 4), (4, 5)],
        *[(6, 6), (7, 7), (7, 7), (7, 8)],
    ]
    retained_rows = rows(drop_near_duplicates(docs), "doc_id", "kept")
    assert retained_rows == [(doc_id, "mine") for doc_id in (None, 1, 4, 4, 6, 7, 7)]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    expected = brute_force_near_dedup((doc["doc_id"], doc["text"]) for doc in docs)
    assert rows(near_duplicates(spark, corpus_dir)) == expected
