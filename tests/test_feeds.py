"""Tests for ingesting landed feed responses. The malformed bodies and error pages are synthetic."""

import dataclasses
import json

import pytest

from tests.builders import (
    day,
    write_landing_folder,
    landed_file_row,
    table,
    weather_body,
)
from tests.compare import assert_same_rows, rows, run_sql
from wardlens.crosscheck import statement
from wardlens.ingest import landing, queries
from wardlens.ingest.feeds import BEDS, SEARCH, WEATHER
from wardlens.sources.formats import read_csv, read_snapshots
from wardlens.sources.tables import TableFolder

START_EPOCH_SECONDS = json.loads(weather_body())["start_s"]
BED_RECORD = (
    '{"date": "2024-01-01", "trust_code": "T1", "metric_name": "m", "metric_value": 4}'
)


def decode(spark, feed, bodies, subject="Norton"):
    """Parse bodies keyed by file name and return the records and the skipped file names."""
    files = [
        landed_file_row(name, feed.name, body, subject) for name, body in bodies.items()
    ]
    inspected_df = feed.inspect(table(spark, "landed_files", files))
    skipped = {
        name for name, reason in rows(inspected_df, "file_path", "reason") if reason
    }
    return feed.expand(inspected_df), skipped


def test_weather_series_expand_to_local_dates(spark):
    bodies = {
        "plain": weather_body(variables=[[None, 1.5]] + [[0, 2]] * 7),
        "summer": weather_body(
            1,
            start_s=START_EPOCH_SECONDS - 3600,
            end_s=START_EPOCH_SECONDS,
            utc_offset_s=3600,
        ),
        "weekly": weather_body(
            end_s=START_EPOCH_SECONDS + 604_801, step_s=604_800, latitude="north"
        ),
    }
    weather_df, skipped = decode(spark, WEATHER, bodies)

    assert not skipped
    assert rows(
        weather_df, "file_path", "obs_date", "latitude", "temp_max", "wind_speed_max"
    ) == [
        ("plain", day(0), 51.5, None, 0),
        ("plain", day(1), 51.5, 1.5, 2),
        ("summer", day(0), 51.5, 0, 70),
        ("weekly", day(0), None, 0, 70),
        ("weekly", day(7), None, 1, 71),
    ]


def test_invalid_weather_responses_are_skipped(spark):
    bodies = {
        "null": None,
        "empty": "",
        "page": "<html>Refused</html>",
        "cut": weather_body()[:-1],
        "trailing": weather_body() + "}",
        "array": f"[{weather_body()}]",
        "single quotes": weather_body().replace('"', "'"),
        "hourly": weather_body(end_s=START_EPOCH_SECONDS + 7200, step_s=3600),
        "no step": weather_body(step_s=0),
        "no offset": weather_body(utc_offset_s=None),
        "fraction": weather_body(start_s=START_EPOCH_SECONDS + 0.5),
        "quoted": weather_body(start_s=str(START_EPOCH_SECONDS)),
        "seven": weather_body(variables=[[1, 2]] * 7),
        "short": weather_body(variables=[[1, 2]] * 7 + [[1]]),
        "null series": weather_body(variables=[[1, 2]] * 7 + [None]),
        "text entry": weather_body(variables=[[1, "2"]] * 8),
        "no days": weather_body(0),
        "overflow": weather_body(start_s=-(2**63), end_s=2**63 - 1),
        "far future": weather_body(start_s=2**60, end_s=2**60 + 2 * 86_400),
    }
    weather_df, skipped = decode(spark, WEATHER, bodies)
    assert (weather_df.count(), skipped) == (0, set(bodies))


def test_each_search_export_is_parsed_with_its_own_header(spark):
    valid_bodies = {
        "crlf": 'date,"flu, bad",isPartial\r\n2024-01-01,5,True\r\n\r\n2024-01-01,5,True\r\n',
        "swapped": '"flu, bad",other,date\n"7",99,2024-01-02\n<1,99,2024-02-30\n8',
    }
    invalid_bodies = {
        "null": None,
        "header only": 'date,"flu, bad"\n\n',
        "other keyword": "date,fever\n2024-01-01,5\n",
        "upper case": 'DATE,"flu, bad"\n2024-01-01,5\n',
    }
    search_df, skipped = decode(
        spark, SEARCH, valid_bodies | invalid_bodies, subject="flu, bad"
    )

    assert skipped == set(invalid_bodies)
    assert rows(search_df, "file_path", "week_start", "search_volume") == [
        ("crlf", day(0), 5),
        ("crlf", day(0), 5),
        ("swapped", None, None),
        ("swapped", None, 8),
        ("swapped", day(1), 7),
    ]


def test_mistyped_bed_field_is_nulled_without_dropping_record(spark):
    mistyped = """[
        {"date": 20240101, "trust_code": 7, "metric_name": " m ", "metric_value": "4"},
        {"metric_value": 1e2, "date": "2024-01-01", "trust_code": {"a": 1}, "extra": [1]},
        {"metric_value": true}
    ]"""
    invalid_bodies = {
        "object": BED_RECORD,
        "empty": "[]",
        "cut": f"[{BED_RECORD}, {BED_RECORD}",
        "trailing": f"[{BED_RECORD}] []",
        "number": f"[{BED_RECORD}, 3]",
        "null entry": f"[{BED_RECORD}, null]",
    }
    beds_df, skipped = decode(spark, BEDS, {"mistyped": mistyped} | invalid_bodies)

    assert skipped == set(invalid_bodies)
    assert rows(beds_df.drop("file_path", "extract_date")) == [
        (None, None, None, None),
        (None, None, " m ", None),
        (day(0), None, None, 100),
    ]


def test_rerun_overwrites_only_its_own_date_partitions(spark, tmp_path):
    def load(*files):
        landing.load_feed(WEATHER, table(spark, "landed_files", files), str(tmp_path))

    load(
        *[
            landed_file_row(f"run {run}", "weather", weather_body(1), run=run)
            for run in range(3)
        ],
        landed_file_row("broken", "weather", "{", run=1),
    )
    load(
        landed_file_row("mended", "weather", weather_body(1), run=1),
        landed_file_row("lost", "weather", "", run=2),
    )

    for file_format in WEATHER.formats:
        path = f"{tmp_path}/weather/{file_format}"
        snapshots_df = read_snapshots(spark, path, file_format, WEATHER.schema)
        saved_rows = rows(snapshots_df, "extract_date", "file_path")
        assert saved_rows == [(day(0), "run 0"), (day(1), "mended")]
    assert rows(
        read_csv(spark, f"{tmp_path}/weather/skipped"), "file_path", "reason"
    ) == [("lost", "The body is empty")]


def test_json_with_trailing_content_is_skipped(spark):
    for feed, body in ((WEATHER, weather_body()), (BEDS, f"[{BED_RECORD}]")):
        suffixes = [',"next":null', ',"is_whole":true}<html>', "]", f",{body}", "}"]
        _, skipped = decode(
            spark, feed, {suffix: body + suffix for suffix in [" \n", *suffixes]}
        )
        assert skipped == set(suffixes)


def test_landing_folder_is_summarised_per_run_and_feed(spark, tmp_path):
    files = [
        landed_file_row("1.json", "weather", weather_body(3)),
        landed_file_row("retry.json", "weather", ""),
        landed_file_row("1.csv", "search", "date,fever\nunknown,3\n", subject="fever"),
        landed_file_row("1.txt", "tides", "high"),
    ]
    landing_dir = write_landing_folder(tmp_path / "landing", files)
    summary_df = landing.load_landing_folder(spark, landing_dir, f"{tmp_path}/out")

    assert rows(summary_df.drop("extract_date")) == [
        ("beds", 0, 0, 0, 0, None, None, [], "Manual download required"),
        ("search", 1, 0, 1, 1, None, None, ["fever"], "OK"),
        ("weather", 2, 1, 3, 1, day(0), day(2), [], "OK"),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/unrecognised"), "feed") == [
        ("tides",)
    ]


def test_failed_feed_is_reported_without_blocking_other_feeds(
    spark, tmp_path, monkeypatch
):
    def fail(files):
        raise OSError("The store is unreachable")

    files = [
        landed_file_row("w", "weather", weather_body()),
        landed_file_row("b", "beds", f"[{BED_RECORD}]"),
    ]
    landed_df = table(spark, "landed_files", files)
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup, match="weather"):
        patch.setattr(
            landing, "FEEDS", (dataclasses.replace(WEATHER, parse=fail), SEARCH, BEDS)
        )
        landing.load_all_feeds(landed_df, str(tmp_path))

    assert rows(
        spark.read.parquet(f"{tmp_path}/summary"), "feed", "records", "status"
    ) == [
        ("beds", 1, "OK"),
        ("search", 0, "No data retrieved"),
        ("weather", 0, "Failed"),
    ]
    rerun_df = landing.load_all_feeds(landed_df, str(tmp_path))
    assert rows(rerun_df, "feed", "records") == [
        ("beds", 1),
        ("search", 0),
        ("weather", 2),
    ]


def test_union_of_accepted_and_quarantined_files_equals_input(
    spark, awkward_dir, tmp_path
):
    quarantined_df = queries.quarantine_landed_files(spark, awkward_dir, str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/accepted").unionByName(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("reason")
    )

    assert_same_rows(
        quarantined_df.drop("reason"),
        run_sql(statement("unloadable_files"), awkward_dir),
    )
    assert all(reason for (reason,) in rows(quarantined_df, "reason"))
    assert_same_rows(saved_df, TableFolder(spark, awkward_dir)["landed_files"])
