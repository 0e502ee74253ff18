import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import (
    documents,
    generate_prose,
    has_python_operator,
    make_docs_with_ids,
)
from wardlens.llm import edit_join
from wardlens.llm.edit_distance import banded_edit_distance
from wardlens.llm.edit_join import find_near_duplicate_lines
from wardlens.llm.line_dedup import dedup_lines
from wardlens.llm.pivot_keys import pivot_keys
from wardlens.llm.queries import deduplicated_lines
from wardlens.sources.tables import literal_table

LINE = "The quick brown fox jumps over the lazy dog."


def apply_random_edits(rng, text, n_edits, alphabet="ab é😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(second, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def find_duplicate_positions(lines, max_edits, min_length):
    """Return the positions of lines that duplicate an earlier line, by comparing all pairs."""
    # DuckDB computes edit distance over bytes, so map each character to a unique byte first.
    alphabet = {ord(c): code for code, c in enumerate(sorted(set("".join(lines))), 1)}
    assert len(alphabet) < 128
    table = pa.table(
        {"n": range(len(lines)), "line": [line.translate(alphabet) for line in lines]}
    )
    with duckdb.connect() as connection:
        connection.register("lines", table)
        duplicates = connection.sql(f"""
            SELECT DISTINCT b.n FROM lines a JOIN lines b
            ON a.n < b.n AND abs(length(a.line) - length(b.line)) <= {max_edits}
            WHERE CASE WHEN least(length(a.line), length(b.line)) < {min_length}
                         OR abs(length(a.line) - length(b.line)) > {max_edits}
                       THEN a.line = b.line
                       ELSE levenshtein(a.line, b.line) <= {max_edits} END
        """).fetchall()
    return {n for (n,) in duplicates}


def brute_force_line_dedup(texts, max_edits=2):
    doc_lines = [text.split("\n") for text in texts]
    positions = [
        (i, j)
        for i, lines in enumerate(doc_lines)
        for j, x in enumerate(lines)
        if x.strip()
    ]
    removed = {
        positions[n]
        for n in find_duplicate_positions(
            [doc_lines[i][j] for i, j in positions], max_edits, 32
        )
    }
    return [
        (
            i,
            "\n".join(line for j, line in enumerate(lines) if (i, j) not in removed),
            [j for j in range(len(lines)) if (i, j) in removed],
        )
        for i, lines in enumerate(doc_lines)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_matrix(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 80])))
        for _ in range(1000)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, limit + 3)))
        for text in texts
    ]
    df = literal_table(spark, pairs, "a string, b string")
    result = df.withColumn("d", banded_edit_distance(F.col("a"), F.col("b"), limit))
    assert rows(result) == sorted(
        (a, b, min(distance(a, b), limit + 1)) for a, b in pairs
    )


def test_lines_are_duplicates_at_two_edits_but_not_three(spark):
    two_edits = LINE.replace("quick", "quack")[:-1]
    three_edits = LINE.replace("fox", "cat")
    texts = [f"{LINE}\nYes\n\n{LINE}", f"{two_edits}\n\n{three_edits}\nYet\nYes", LINE]
    result = dedup_lines(documents(spark, texts))
    assert rows(result) == [
        (0, f"{LINE}\nYes\n", [3]),
        (1, f"\n{three_edits}\nYet", [0, 4]),
        (2, "", [0]),
    ]
    assert not has_python_operator(result)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [generate_prose(rng, 40)[:length] for length in range(28, 125)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(1200)
    ]
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    assert rows(
        dedup_lines(documents(spark, texts), max_edits)
    ) == brute_force_line_dedup(texts, max_edits)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("max_recuts", [0, 3])
def test_finds_all_matches_in_oversized_buckets(spark, max_recuts):
    rng = random.Random(5)
    lines = {
        f"Order {rng.randrange(10**6)} has left our warehouse today."
        for _ in range(250)
    }
    lines |= {apply_random_edits(rng, LINE, 4) for _ in range(250)}
    lines = rng.sample(sorted(lines), len(lines))
    df = literal_table(spark, list(enumerate(lines)), "place bigint, line string")
    result = find_near_duplicate_lines(df, 2, bucket_lines=12, max_recuts=max_recuts)
    assert [pos for (pos,) in rows(result)] == sorted(
        find_duplicate_positions(lines, 2, 0)
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_texts_share_a_key_for_any_pivot(spark, max_edits):
    rng = random.Random(max_edits)
    pivots = ["".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in range(4000)]
    texts = [
        apply_random_edits(rng, pivot, rng.randint(0, 4), "abc") for pivot in pivots
    ]
    cases = [
        (p, t, apply_random_edits(rng, t, max_edits, "abc"))
        for p, t in zip(pivots, texts, strict=True)
    ]
    df = literal_table(spark, cases, "pivot string, a string, b string")
    keys = [pivot_keys(F.col(name), F.col("pivot"), max_edits) for name in "ab"]
    assert rows(df.filter(~F.arrays_overlap(*keys))) == []


def test_bucket_size_is_bounded_for_templates_and_line_variants(spark, monkeypatch):
    def verify_spy(entries, *args):
        max_bucket_sizes.append(entries.agg(F.max("n_indexed")).first()[0])
        return original_verify(entries, *args)

    rng = random.Random(6)
    max_bucket_sizes = []
    original_verify = edit_join._verify
    lines = [
        f"Your parcel {rng.getrandbits(48):012x} has left. {LINE}" for _ in range(3000)
    ]
    base_line = generate_prose(rng, 30)
    for pos in rng.choices(range(len(base_line)), k=3000):
        lines.append(f"{base_line[:pos]}{rng.getrandbits(48):012x}{base_line[pos:]}")
    lines += [lines[0].replace("parcel ", "parcel#"), f"<{lines[-1]}>"]
    monkeypatch.setattr(edit_join, "_verify", verify_spy)

    df = literal_table(spark, list(enumerate(lines)), "place bigint, line string")
    assert rows(find_near_duplicate_lines(df, 2, bucket_lines=100)) == [
        (6000,),
        (6001,),
    ]
    assert max_bucket_sizes[0] <= 100


def test_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_prose(random.Random(0), 30_000)
    edge_cases = [
        (None, LINE),
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (4, LINE),
        (4, LINE),
        (5, LINE),
    ]
    docs = make_docs_with_ids(
        spark, [*edge_cases, (6, long_text), (7, f"x{long_text}y\nend")]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("removed", "row", "removed_lines")}
    )
    result = dedup_lines(docs)

    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text") == [
        *edge_cases[:-1],
        (5, ""),
        (6, long_text),
        (7, "end"),
    ]
    assert set(rows(result, "removed", "row")) == {("mine", "mine")}


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = deduplicated_lines(spark, small_dir)
    assert rows(result, "doc_id", "text", "removed_lines") == brute_force_line_dedup(
        texts
    )
