import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpus import generate_prose
from wardlens.sources.formats import write_parquet
from wardlens.sources.tables import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS = "doc_id bigint, quality int"

JUNK, SHORT, COPY, NEAR_COPY, QUOTING = range(100, 105)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input and each stage's output for clean documents plus one test case per stage."""
    rng = random.Random(0)
    work_dir = tmp_path_factory.mktemp("stages")
    texts = {
        n: f"{generate_prose(rng, 120)}\n{generate_prose(rng, 9)}" for n in range(60)
    }
    # Synthetic text, deliberately corrupted to fail the quality filter.
    texts |= {
        n: generate_prose(rng, 90).replace(" ", "### ") for n in (*range(60, 70), JUNK)
    }
    texts |= {SHORT: "Too short.", COPY: texts[1], NEAR_COPY: f"Foreword {texts[2]}"}
    texts |= {QUOTING: f"{generate_prose(rng, 60)}\n{texts[3][1:]}", 105: None, 106: ""}
    texts |= {107: generate_prose(rng, 30_000), None: generate_prose(rng, 60)}

    records = [
        (n, text, None, "small" if n in range(6) else None, None)
        for n, text in texts.items()
    ]
    docs = literal_table(spark, [*records, records[9]], DOCUMENTS_SCHEMA)
    docs = docs.withColumns(
        {n: F.lit("mine") for n in ("kept", "copy", "document", "removed_lines")}
    )
    labels = literal_table(spark, [(n, int(n < 60)) for n in range(30, 70)], LABELS)
    write_parquet(labels, f"{work_dir}/labels.parquet")

    results = {"input": docs}
    for name, apply in corpus_pipeline.STAGES:
        docs = results[name] = write_parquet(
            apply(spark, docs, str(work_dir)), f"{work_dir}/{name}"
        )
    return results


def ids(table):
    return Counter(doc_id for (doc_id,) in rows(table, "doc_id"))


def test_each_filter_drops_only_expected_documents(outputs):
    input_ids, after_quality, after_line_dedup, after_near_dedup = map(
        ids, list(outputs.values())[:4]
    )
    assert set(input_ids - after_quality) == {*range(60, 70), JUNK, SHORT, 105, 106}
    assert set(after_quality - after_line_dedup) == {COPY}
    assert set(after_line_dedup - after_near_dedup) == {NEAR_COPY}


def test_n_chars_is_recomputed_after_line_removal(outputs):
    [(text, n_chars)] = rows(
        outputs["near_dedup"].filter(f"doc_id = {QUOTING}"), "text", "n_chars"
    )
    assert "\n" not in text and n_chars == len(text)


def test_all_stages_except_last_preserve_input_columns(outputs):
    for df in list(outputs.values())[:-1]:
        assert df.dtypes == outputs["input"].dtypes
        assert set(rows(df, *df.columns[5:])) == {("mine",) * 4}


def test_mixing_upsamples_documents_and_packing_includes_every_copy(outputs):
    mixed_ids = ids(outputs["source_mixing"])
    assert (
        mixed_ids.keys() < ids(outputs["near_dedup"]).keys()
        and max(mixed_ids.values()) > 2
    )
    assert ids(outputs["packing"].filter("piece = 0")) == mixed_ids


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name, apply):
    edge_cases = [
        (None,) * 5,
        (1, None, None, None, None),
        *[(2, "", None, "a", 0)] * 2,
    ]
    result = ids(
        apply(spark, literal_table(spark, edge_cases, DOCUMENTS_SCHEMA), "unused")
    )
    if name == "source_mixing":
        assert result.keys() <= {None, 1, 2}
    else:
        assert result == Counter({None: 1, 1: 1, 2: 0 if name == "near_dedup" else 2})


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_parquet(
        literal_table(spark, [], DOCUMENTS_SCHEMA), f"{tmp_path}/documents.parquet"
    )
    write_parquet(literal_table(spark, [], LABELS), f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_run_resumes_after_completed_stages(
    spark, corpus_dir, tmp_path, monkeypatch
):
    stage_calls = []

    def run_pipeline(last_condition):
        def make_filter_stage(condition):
            return lambda _spark, docs, _data_dir: stage_calls.append(
                condition
            ) or docs.filter(condition)

        stages = [
            ("first", make_filter_stage("doc_id >= 1000000")),
            ("last", make_filter_stage(last_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, work_dir=str(tmp_path))

    failing_condition = "assert_true(doc_id < 0, 'planted stop') IS NULL"
    with pytest.raises(Exception, match="planted stop"):
        run_pipeline(failing_condition)
    for _ in range(2):
        assert [row.doc_id for row in run_pipeline("text = ''").collect()] == [
            1_000_000
        ]
    assert stage_calls == ["doc_id >= 1000000", failing_condition, "text = ''"]
