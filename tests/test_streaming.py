"""Tests that live tables give the same result regardless of batching, arrival order and restarts."""

import shutil
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    beds,
    day,
    make_complete_reports,
    write_landing_folder,
    landed_file_row,
    region_city_row,
    report,
    table,
    tables,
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
from wardlens.sources.tables import TableFolder
from wardlens.streaming import queries
from wardlens.streaming.occupancy import (
    ColdPressureAlerts,
    RegionalPressure,
    TrafficLights,
)
from wardlens.streaming.reports import ArrivalMonitor, EnrichedReports, LatestReadings
from wardlens.streaming.weather import LandedWeather, WatchedWeather

# Maps each job to its class and streaming inputs. The job reads all other inputs as static tables.
LIVE_TABLES = {
    "stream_latest_readings": (LatestReadings, ["fact_daily"]),
    "stream_enriched_reports": (EnrichedReports, ["fact_daily"]),
    "stream_arrival_monitor": (ArrivalMonitor, ["fact_daily"]),
    "stream_regional_pressure": (RegionalPressure, ["fact_daily"]),
    "stream_trust_traffic_lights": (TrafficLights, ["fact_daily"]),
    "stream_cold_pressure_alerts": (ColdPressureAlerts, ["fact_daily", "weather"]),
    "stream_landed_weather": (LandedWeather, ["landed_files"]),
}
INPUTS = {"fact_daily", "weather", "landed_files", "dim_org", "region_city", "trends"}

# Three weeks around New Year provide enough data and keep the partition count low.
PERIOD_FILTERS = {
    "fact_daily": [("report_date", ">=", day(-10)), ("report_date", "<=", day(10))],
    "weather": [("obs_date", ">=", day(-12)), ("obs_date", "<=", day(12))],
}
PARTITION_COLUMNS = {
    "fact_daily": ["report_date"],
    "weather": ["obs_date"],
    "landed_files": ["feed", "extract_date"],
}


def write_feed_batch(source_dir, data_dir, feeds, batch_index):
    """Write a random half of each feed to a new file, so dates and versions arrive out of order."""
    for name in feeds:
        source_table = pq.read_table(
            f"{source_dir}/{name}.parquet", filters=PERIOD_FILTERS.get(name)
        )
        batch_mask = (
            np.random.default_rng(5).integers(2, size=source_table.num_rows)
            == batch_index
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            source_table.filter(batch_mask),
            data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_failure_before_commit_recovers_without_loss_or_duplicates(
    spark, small_dir, tmp_path, monkeypatch, name
):
    live_table_cls, feeds = LIVE_TABLES[name]
    data_dir = tmp_path / "data"
    original_apply = live_table_cls.apply

    def run_job():
        return getattr(queries, name)(spark, str(data_dir), f"{tmp_path}/live")

    def apply_then_fail(live_table, batch_df, batch_id):
        original_apply(live_table, batch_df, batch_id)
        raise InterruptedError("stop")

    write_feed_batch(small_dir, data_dir, feeds, 0)
    for static_input in INPUTS.difference(feeds):
        shutil.copy(f"{small_dir}/{static_input}.parquet", data_dir)
    run_job()

    write_feed_batch(small_dir, data_dir, feeds, 1)
    with monkeypatch.context() as patch:
        patch.setattr(live_table_cls, "apply", apply_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError: stop"):
            run_job()

    expected = run_sql(statement(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(run_job(), expected)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_partitioned_input_matches_flat_input_and_discovers_new_partitions(
    spark, small_dir, tmp_path, name
):
    flat_dir, partitioned_dir, (_, feeds) = (
        tmp_path / "flat",
        tmp_path / "partitioned",
        LIVE_TABLES[name],
    )
    for folder in (flat_dir, partitioned_dir):
        folder.mkdir()
        for static_input in INPUTS.difference(feeds):
            shutil.copy(f"{small_dir}/{static_input}.parquet", folder)

    for batch_index in (0, 1):
        for feed in feeds:
            source_table = pq.read_table(
                f"{small_dir}/{feed}.parquet", filters=PERIOD_FILTERS.get(feed)
            )
            pq.write_table(source_table, flat_dir / f"{feed}.parquet")
            batch_mask = (
                source_table[PARTITION_COLUMNS[feed][-1]].to_numpy().astype(int) % 2
                == batch_index
            )
            path = partitioned_dir / f"{feed}.parquet"
            pq.write_to_dataset(
                source_table.filter(batch_mask), path, PARTITION_COLUMNS[feed]
            )
        result_df = getattr(queries, name)(
            spark, str(partitioned_dir), f"{tmp_path}/live"
        )

    assert_same_rows(result_df, run_sql(statement(name), flat_dir))


def test_running_query_ingests_new_files(spark, small_dir, tmp_path):
    data_dir = tmp_path / "data"
    write_feed_batch(small_dir, data_dir, ["fact_daily"], 0)
    write_feed_batch(small_dir, tmp_path / "on the way", ["fact_daily"], 1)
    live_table = ArrivalMonitor(spark, f"{tmp_path}/live")

    query = live_table.start(
        TableFolder(spark, str(data_dir)).stream("fact_daily"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        second_file = "fact_daily.parquet/1.parquet"
        (data_dir / second_file).hardlink_to(tmp_path / "on the way" / second_file)
        # Wait twice: the first call may return based on a listing taken before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert_same_rows(
        live_table.read(), run_sql(statement("stream_arrival_monitor"), data_dir)
    )


def test_reports_are_deduplicated_across_batches(spark, tmp_path):
    live_table = EnrichedReports(
        spark, str(tmp_path), tables(spark, dim_org=[trust(1)])
    )
    initial_reports = [
        report(0, 1, "beds_open", 10),
        report(0, None, "beds_open", None),
    ]

    for batch_id, reports in enumerate(
        [initial_reports * 2, [*initial_reports, report(0, 1, "beds_open", 11)]]
    ):
        live_table.apply(
            live_table.prepare(table(spark, "fact_daily", reports)), batch_id
        )

    assert rows(live_table.read(), "trust_name", "metric_value") == [
        (None, None),
        ("Trust 1", 10),
        ("Trust 1", 11),
    ]


def test_batch_is_deduplicated_and_enriched_in_one_shuffle(
    spark, tmp_path, no_broadcasts
):
    live_table = EnrichedReports(
        spark, str(tmp_path), tables(spark, dim_org=[trust(1)])
    )
    reports = [
        *make_complete_reports(days=3, trusts=10, metrics=100),
        report(0, None, "beds_open", None),
    ]
    batch_df = live_table.prepare(table(spark, "fact_daily", reports))

    shuffled_rows, _ = count_shuffled_and_written_rows(
        spark, lambda: live_table.apply(batch_df, 0)
    )
    live_table.apply(batch_df.union(batch_df), 1)
    assert shuffled_rows < 1.5 * len(reports)
    assert_same_rows(live_table.read().select(batch_df.columns), batch_df)


def test_late_row_is_deduplicated_against_small_subset_of_partition(
    spark, tmp_path, monkeypatch
):
    def spy_deduplicate(batch_df, existing_df):
        existing_counts.append(existing_df.count())
        return deduplicate(batch_df, existing_df)

    live_table = EnrichedReports(spark, str(tmp_path), tables(spark))
    existing_counts = []
    deduplicate = live_table._not_yet_appended
    monkeypatch.setattr(live_table, "_not_yet_appended", spy_deduplicate)
    full_day_reports = [row for key in range(200) for row in beds(0, key, 50)]
    for batch_id, reports in enumerate(
        [full_day_reports, [report(0, 7, "ae_diverts", 1)]]
    ):
        live_table.apply(
            live_table.prepare(table(spark, "fact_daily", reports)), batch_id
        )

    assert existing_counts == [0, 2] and live_table.read().count() == 401


def test_bucket_count_is_persisted_and_only_affected_buckets_are_rewritten(
    spark, tmp_path
):
    dim_org = table(spark, "dim_org", [trust(key) for key in range(60)])
    live_table = TrafficLights(spark, str(tmp_path), dim_org, buckets=40)
    live_table.apply(
        table(
            spark, "fact_daily", [row for key in range(60) for row in beds(0, key, 50)]
        ),
        0,
    )
    files_before = set(tmp_path.glob("trust_status/bucket=*/*.parquet"))

    resumed_table = TrafficLights(spark, str(tmp_path), dim_org)
    resumed_table.apply(table(spark, "fact_daily", beds(1, 7, 99)), 1)
    rewritten_files = (
        set(tmp_path.glob("trust_status/bucket=*/*.parquet")) - files_before
    )

    assert len({path.parent for path in files_before}) > 16
    assert len({path.parent for path in rewritten_files}) == 1
    assert rows(resumed_table.read().groupBy("light").count()) == [
        ("green", 59),
        ("red", 1),
    ]


def test_either_feed_can_raise_and_clear_alert(spark, tmp_path):
    static_tables = tables(spark, dim_org=[trust(1)], region_city=[region_city_row()])
    live_table = ColdPressureAlerts(spark, str(tmp_path), static_tables)
    steps = [
        ([], [temperature(0, 4)], []),
        (beds(0, 1, 95), [], [(0.95, 4)]),
        ([], [temperature(0, 8)], []),
        ([], [temperature(0, 0)], [(0.95, 4)]),
        (beds(0, 1, 95, capacity=200), [], []),
    ]
    for batch_id, (reports, weather, expected_alerts) in enumerate(steps):
        feeds = table(spark, "fact_daily", reports), table(spark, "weather", weather)
        live_table.apply(live_table.prepare(live_table.both_feeds(*feeds)), batch_id)
        assert rows(live_table.read(), "occupancy_rate", "temp_mean") == expected_alerts


def test_traffic_light_requires_both_metrics_and_keeps_latest_date(spark, tmp_path):
    live_table = TrafficLights(
        spark, str(tmp_path), table(spark, "dim_org", [trust(1)])
    )
    occupied, capacity = beds(20, 1, 100)
    steps = [
        ([occupied], []),
        (beds(10, 1, 90), [(day(10), "amber", 0.9, None)]),
        ([capacity], [(day(20), "red", 1.0, None)]),
        ([*beds(19, 1, 50), *beds(13, 1, 1)], [(day(20), "red", 0.75, "green")]),
    ]
    for batch_id, (reports, expected_status) in enumerate(steps):
        live_table.apply(
            live_table.prepare(table(spark, "fact_daily", reports)), batch_id
        )
        columns = ["report_date", "light", "occupancy_7day_avg", "previous_light"]
        assert rows(live_table.read(), *columns) == expected_status


def test_arrival_monitor_handles_timestamp_in_dst_gap(spark, tmp_path):
    live_table = ArrivalMonitor(spark, str(tmp_path))
    reports = [
        report(67, 1, "beds_open", -1, reported_at=datetime(2024, 3, 10, 2, 59, 59))
    ]
    live_table.apply(live_table.prepare(table(spark, "fact_daily", reports)), 0)
    assert rows(live_table.read()) == [(datetime(2024, 3, 10, 2), None, 1, 0, 1, 1, 2)]


def test_new_weather_files_are_ingested_exactly_once(spark, tmp_path):
    def ingest_files(*files):
        folder = write_landing_folder(tmp_path / "landing", files)
        return WatchedWeather(spark, f"{tmp_path}/live", folder).watch()

    # The truncated response is synthetic test data.
    ingest_files(
        landed_file_row("1.json", "weather", weather_body(2)),
        landed_file_row("2.json", "weather", '{"lat'),
    )
    summary_df = ingest_files(
        landed_file_row("3.json", "weather", weather_body(1)),
        landed_file_row("4.json", "weather", weather_body(0)),
    )

    assert rows(summary_df) == [
        ("Norton", day(0), 4, 1, 3, day(0), day(1), pytest.approx(61 / 3))
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/live/days/extract_date={day(0)}").count() == 3
    )
    assert rows(spark.read.parquet(f"{tmp_path}/live/quarantine"), "body") == [
        ('{"lat',)
    ]


def test_failed_download_is_counted_and_replayed_batch_uses_same_files(
    spark, tmp_path, monkeypatch
):
    def ingest_files(*files):
        return WatchedWeather(
            spark, f"{tmp_path}/live", write_landing_folder(tmp_path / "landing", files)
        ).watch()

    def apply_then_fail(live_table, batch_df, batch_id):
        original_apply(live_table, batch_df, batch_id)
        raise InterruptedError("stop")

    original_apply = LandedWeather.apply
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stop"
    ):
        patch.setattr(LandedWeather, "apply", apply_then_fail)
        ingest_files(
            landed_file_row("_1.json", "weather", weather_body(2)),
            landed_file_row("2.json", "weather", ""),
        )
    rows_after_restart = rows(
        ingest_files(landed_file_row("3.json", "weather", weather_body(1)))
    )

    assert rows(ingest_files()) == rows_after_restart
    assert rows_after_restart[0][2:5] == (3, 1, 3)
    assert rows(spark.read.parquet(f"{tmp_path}/live/quarantine"), "reason") == [
        ("The body is empty",)
    ]


def test_readings_backlog_is_shuffled_and_written_once(spark, tmp_path):
    live_table = LatestReadings(spark, str(tmp_path))
    reports = make_complete_reports(3, trusts=100, metrics=10)
    batch_df = live_table.prepare(table(spark, "fact_daily", reports))

    shuffled_rows, written_rows = count_shuffled_and_written_rows(
        spark, lambda: live_table.apply(batch_df, 0)
    )
    assert shuffled_rows < 1.5 * len(reports)
    assert written_rows == live_table.read().count() == len(reports)
