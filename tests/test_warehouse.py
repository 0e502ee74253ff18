"""Tests for building, loading and merging into the warehouse."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    at,
    day,
    landed_file_row,
    report,
    save_tables,
    table,
    temperature,
    trust,
    weather_body,
)
from tests.compare import (
    assert_same_rows,
    rows,
    count_shuffled_and_written_rows,
    run_sql,
)
from wardlens.crosscheck import statement
from wardlens.ingest.cleaning import clean_extract
from wardlens.quality.integrity import count_orphans
from wardlens.sources import stored
from wardlens.sources.formats import read_csv, write_csv, write_parquet
from wardlens.sources.schemas import WAREHOUSE_TABLES
from wardlens.sources.tables import TableFolder
from wardlens.warehouse import queries, star
from wardlens.warehouse.facts import FACT_NAMES
from wardlens.warehouse.identity import find_identity_groups
from wardlens.warehouse.merges import CurrentBedValues, WeatherHistory

METRIC_MAP = [
    {
        "metric": label,
        "metric_name": name,
        "service_name": "General",
        "service_category": "Beds",
    }
    for label, name in {"Beds_Open": "beds_open", "Beds_Used": "beds_occupied"}.items()
]


def extracted(
    value="1",
    code="T1",
    name="Trust 1",
    region="North",
    metric="Beds_Open",
    **overrides,
):
    return {
        "report_date": day(0),
        "region_name": region,
        "trust_code": code,
        "trust_name": name,
        "metric": metric,
        "raw_value": value,
        "file_name": "return.xlsx",
        "published_at": at(5),
        **overrides,
    }


def readings(spark, *extract_rows):
    metric_map = table(spark, "metric_map", METRIC_MAP)
    return clean_extract(table(spark, "bed_extract", extract_rows), metric_map)


def test_star_schema_is_complete_consistent_and_overwritten_on_rerun(spark, tmp_path):
    star.write_star_schema(readings(spark, extracted(code="OLD")), str(tmp_path))
    cleaned_df = readings(
        spark,
        extracted("10"),
        extracted("9", code=" T1 ", metric="Beds_Used"),
        extracted("n/a", code="T2", name="New England", region=" "),
        extracted(name=" england total"),
        extracted(code=""),
        extracted(metric="Beds_Unknown", report_date=day(1)),
    )
    warehouse = star.write_star_schema(cleaned_df, str(tmp_path))

    assert rows(warehouse["dim_org"]) == [
        (1, "T1", "Trust 1", "North"),
        (2, "T2", "New England", None),
    ]
    assert rows(warehouse["dim_date"]) == [
        (20240101, day(0), 2024, 1, 1, "Monday", "Winter", False)
    ]
    assert rows(warehouse["fact_daily"], "org_key", "metric_value") == [
        (1, 9),
        (1, 10),
        (2, None),
    ]
    assert set(rows(count_orphans(warehouse), "mismatched_count")) == {(0,)}

    stored_tables = warehouse.as_stored(
        [*FACT_NAMES, "dim_org", "dim_date", "dim_service"]
    )
    assert rows(stored_tables["fact_ga_beds"], "org_key", "occupancy_rate") == [
        (1, 0.9),
        (2, None),
    ]
    for name, parquet_df in stored_tables.items():
        assert rows(
            read_csv(spark, f"{tmp_path}/{name}.csv", parquet_df.schema)
        ) == rows(parquet_df)


def test_loaded_csv_matches_source_and_is_queryable(spark, small_dir, tmp_path):
    source_tables = TableFolder(spark, small_dir)
    for name in WAREHOUSE_TABLES:
        write_csv(source_tables[name], f"{tmp_path}/csv/{name}.csv")

    inferred_tables = star.load_csv_tables(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out", infer_types=True
    )
    assert dict(inferred_tables["dim_date"].dtypes)["date_key"] == "int"

    star.load_csv_tables(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    for name in WAREHOUSE_TABLES:
        assert spark.table(name).dtypes == source_tables[name].dtypes
        assert rows(spark.sql(f"SELECT * FROM {name}")) == rows(source_tables[name])


def test_extend_dim_org_is_idempotent(spark, tmp_path):
    existing_trusts = [trust(40, code="T1", name="Trust 1"), trust(7, region=None)]
    extract_rows = [
        extracted(),
        extracted(name="Renamed"),
        extracted("1", "T7", "Trust 7", region=None),
    ]
    table(spark, "dim_org", existing_trusts).write.parquet(
        f"{tmp_path}/dim_org.parquet"
    )
    table(spark, "bed_extract", extract_rows).write.parquet(
        f"{tmp_path}/bed_extract.parquet"
    )
    columns = ["org_key", "trust_name", "is_new", "previous_key"]

    first_result = rows(
        queries.extend_dim_org(spark, str(tmp_path), str(tmp_path)), *columns
    )
    second_result = rows(
        queries.extend_dim_org(spark, str(tmp_path), str(tmp_path)), *columns
    )

    unchanged_rows = [(7, "Trust 7", False, 7), (40, "Trust 1", False, 40)]
    assert first_result == [*unchanged_rows, (41, "Renamed", True, None)]
    assert second_result == [*unchanged_rows, (41, "Renamed", False, 41)]


def test_failed_in_place_write_preserves_surrogate_keys(spark, tmp_path, monkeypatch):
    def fail_mid_write(df, path):
        write_parquet(
            df.withColumn("trust_code", F.raise_error("lost").cast("string")), path
        )

    folder = save_tables(
        tmp_path, dim_org=[trust(40), trust(7)], bed_extract=[extracted()]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(stored, "write_parquet", fail_mid_write)
        queries.extend_dim_org(spark, folder, folder)
    assert not list(tmp_path.glob("dim_org.parquet/*.parquet"))

    queries.extend_dim_org(spark.newSession(), folder, folder)
    dim_org = TableFolder(spark, folder)["dim_org"]
    assert rows(dim_org, "org_key", "trust_code") == [
        (7, "T7"),
        (40, "T40"),
        (41, "T1"),
    ]


def test_repeated_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    inputs = {"bed_extract": [extracted()], "metric_map": METRIC_MAP}
    folder = save_tables(tmp_path, fact_daily=[report(9, 1, "beds_open", 10)], **inputs)
    first_result = rows(queries.merge_bed_revisions(spark, folder, f"{folder}/out"))
    unaffected_files = set(tmp_path.glob(f"out/*/report_date={day(9)}/*"))

    assert (
        rows(queries.merge_bed_revisions(spark, folder, f"{folder}/out"))
        == first_result
    )
    assert unaffected_files and unaffected_files == set(
        tmp_path.glob(f"out/*/report_date={day(9)}/*")
    )


def test_merge_shuffles_each_incoming_row_once(spark, tmp_path):
    extract_rows = [extracted("1", f"T{key}", f"Trust {key}") for key in range(2000)]
    inputs = {"bed_extract": extract_rows, "metric_map": METRIC_MAP}
    folder = save_tables(tmp_path, fact_daily=[report(9, 1, "beds_open", 10)], **inputs)

    def run_merge():
        assert (
            queries.merge_bed_revisions(spark, folder).count() == len(extract_rows) + 1
        )

    shuffled_rows, _ = count_shuffled_and_written_rows(spark, run_merge)
    assert shuffled_rows < 1.5 * len(extract_rows)


def test_all_mapped_sheets_match_brute_force_extraction(spark, small_dir, tmp_path):
    loaded_df = queries.load_all_service_sheets(spark, small_dir, str(tmp_path))

    columns = [
        "file_name",
        "report_date",
        "region_name",
        "trust_code",
        "trust_name",
        "metric",
    ]
    cells_pdf = pd.DataFrame(
        brute_force.extract_labelled_cells(small_dir), columns=[*columns, "raw_value"]
    )
    cells_pdf.assign(published_at=None).to_parquet(tmp_path / "cells")
    extract_cte = f"WITH bed_extract AS (FROM read_parquet('{tmp_path}/cells')) "
    expected = run_sql(extract_cte + statement("build_star_schema"), small_dir)

    assert_same_rows(loaded_df.drop("file_path"), expected)
    assert set(rows(loaded_df, "file_path")) <= {
        (path,) for path in cells_pdf.file_name
    }
    assert (
        loaded_df.where(F.col("metric_name").rlike("^(noro|long_stay|ae)_")).count() > 0
    )
    skipped_df = read_csv(spark, f"{tmp_path}/skipped_sheets.csv")
    assert set(rows(skipped_df, "status")) == {
        ("unreadable_file",),
        ("no_known_figures",),
    }


def test_revisions_overwrite_only_older_values(spark, tmp_path):
    current_values = CurrentBedValues(spark, str(tmp_path))
    existing_reports = [
        report(0, key, "beds_open", 10, reported_at=at(5)) for key in (1, 2, 3, 4)
    ]
    current_values.add_warehouse(
        table(spark, "fact_daily", [*existing_reports, report(9, 1, "beds_open", 10)])
    )
    unaffected_files = set(tmp_path.glob(f"*/report_date={day(9)}/*"))
    revisions_df = readings(
        spark,
        extracted("99", code="T1", published_at=at(4)),
        extracted("-", code="T2", published_at=at(6)),
        extracted("10", code="T3"),
        extracted("11", code="T4"),
        extracted("5", code="T5"),
    )

    for _ in range(2):
        current_values.add_revisions(revisions_df)
        revised_df = current_values.read().where(F.col("report_date") == day(0))
        assert rows(revised_df, "trust_code", "metric_value", "outcome") == [
            ("T1", 10, "kept"),
            ("T2", None, "updated"),
            ("T3", 10, "kept"),
            ("T4", 11, "updated"),
            ("T5", 5, "inserted"),
        ]
    assert unaffected_files and unaffected_files == set(
        tmp_path.glob(f"*/report_date={day(9)}/*")
    )


def test_weather_upsert_ignores_duplicate_and_stale_downloads(spark, tmp_path):
    history = WeatherHistory(spark, str(tmp_path))
    history.add_warehouse(
        table(
            spark,
            "weather",
            [temperature(-1, 1), temperature(-1, 2), temperature(0, 3)],
        )
    )
    newer = landed_file_row(
        "a", "weather", weather_body(variables=[[None, 7]] * 8), run=9
    )
    older = landed_file_row("z", "weather", weather_body(), run=2)

    for download in (newer, older, newer):
        history.add_downloads(
            table(
                spark, "landed_files", [download, landed_file_row("x", "weather", "")]
            )
        )
        assert rows(
            history.read(), "obs_date", "temp_mean", "extract_date", "outcome"
        ) == [
            (day(-1), 1.5, None, "kept"),
            (day(0), None, day(9), "updated"),
            (day(1), 7, day(9), "inserted"),
        ]
    assert rows(read_csv(spark, f"{tmp_path}/skipped_files.csv"), "file_path") == [
        ("x",)
    ]


@pytest.mark.parametrize("length", [1, 60])
def test_identity_groups_are_transitive_and_never_match_codes_to_names(spark, length):
    linked_trusts = [
        trust(100 - n, code=f"C{n // 2}", name=f"N{(n + 1) // 2}")
        for n in range(length)
    ]
    groups_df = find_identity_groups(
        table(spark, "dim_org", [*linked_trusts, trust(1, code="N0", name="C0")])
    )

    assert set(
        rows(groups_df, "group_key", "group_size", "code_count", "name_count")
    ) == {
        (1, 1, 1, 1),
        (101 - length, length, (length + 1) // 2, length // 2 + 1),
    }


def test_wide_fact_is_written_as_parquet_and_csv(spark, small_dir, tmp_path):
    fact_df = queries.build_fact_ga_beds(spark, small_dir, str(tmp_path))
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/fact_ga_beds.csv", fact_df.schema), fact_df
    )
