"""Tests for file round trips and stored table recovery after an interrupted update."""

import csv
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import day, write_landing_folder, landed_file_row
from tests.compare import rows
from wardlens.session import run_concurrently
from wardlens.sources import formats, scratch, stored, walk
from wardlens.sources.files import read_landing_folder, read_workbook_folder
from wardlens.sources.tables import literal_table, publish_stored

# Synthetic strings that CSV writers and readers often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "\\N",
]
EDGE_CASE_TEXTS += ["#x", "é😀", "null", '",\n"', "\t", "x" * 10_000]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    records = [
        (text, 0.1 + 0.2, dst_gap_timestamp, day(0), True, text)
        for text in EDGE_CASE_TEXTS * 2
    ]
    source_df = literal_table(
        spark,
        [*records, (None,) * 6],
        "first string, n double, at timestamp_ntz, on date, flag boolean, last string",
    )
    assert rows(formats.write_csv(source_df, f"{tmp_path}/table")) == rows(source_df)


def test_compressed_csv_round_trip_preserves_values_and_detects_multiline(
    spark, tmp_path
):
    source_df = literal_table(spark, enumerate(EDGE_CASE_TEXTS), "n int, text string")
    formats.write_csv(source_df, f"{tmp_path}/table", compression="gzip")

    loaded_df = formats.read_external_csv(
        spark, f"{tmp_path}/table", "n int, text string"
    )
    assert list(tmp_path.glob("table/*.csv.gz")) and rows(loaded_df) == rows(source_df)


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        b"day,beds,rate,name\r\n2024-01-01,3,0.5,a\r\n"
    )
    df = formats.read_csv(spark, f"{tmp_path}/table.csv")

    assert [dtype for _, dtype in df.dtypes] == ["date", "int", "double", "string"]
    assert rows(df) == [(date(2024, 1, 1), 3, 0.5, "a")]


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        formats.read_csv(spark, f"{tmp_path}/table.csv", "a int, b int").collect()


def test_integer_column_accepts_point_zero_and_rejects_fractions(spark, tmp_path):
    def parse_csv(content):
        (tmp_path / "table.csv").write_text(f"name,n\n{content}")
        df = formats.read_external_csv(
            spark, f"{tmp_path}/table.csv", "name string, n bigint"
        )
        return rows(df, "n")

    assert parse_csv(f"a,11.0\nb,\nc,{2**63 - 1}\n") == [(None,), (11,), (2**63 - 1,)]
    with pytest.raises(Exception, match="n is not a whole number: 11.5"):
        parse_csv("a,11.5\n")


def test_published_view_reflects_overwrite_in_new_session(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    formats.write_parquet(spark.range(2), path)
    spark.sql(f"CREATE DATABASE shared_views LOCATION '{tmp_path}/database'")
    publish_stored(spark, "doubled", path, ["id * 2 AS twice"], database="shared_views")
    formats.write_parquet(spark.range(3), path)

    assert rows(spark.newSession().table("shared_views.doubled")) == [(0,), (2,), (4,)]


def test_read_workbook_folder_includes_nested_hidden_and_empty_files(spark, tmp_path):
    folder = tmp_path / "bed returns 100%"
    (folder / "week 1").mkdir(parents=True)
    (folder / "week 1" / "côte (1).xlsx").write_bytes(b"abc")
    (folder / "week 1" / "empty é+1%20.xlsx").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"abc")
    (folder / "_old" / "a" / "b=1").mkdir(parents=True)
    for hidden_path in ("_jan.xlsx", ".feb.xlsx", "_old/a/b=1/c.xlsx"):
        (folder / hidden_path).write_bytes(b"x")

    assert rows(read_workbook_folder(spark, str(folder))) == [
        (".feb.xlsx", b"x"),
        ("_jan.xlsx", b"x"),
        ("_old/a/b=1/c.xlsx", b"x"),
        ("week 1/côte (1).xlsx", b"abc"),
        ("week 1/empty é+1%20.xlsx", b""),
    ]


def test_read_landing_folder_parses_feed_date_and_subject_from_path(spark, tmp_path):
    write_landing_folder(
        tmp_path,
        [
            landed_file_row(
                "1.csv", "search", "\N{BYTE ORDER MARK}date", subject="A&E + 24/7"
            )
        ],
    )
    for name in ("stray.json", "_SUCCESS", ".stray.json.crc"):
        (tmp_path / name).write_text("{}")

    files_df = read_landing_folder(spark, str(tmp_path))
    assert rows(files_df, "feed", "subject", "extract_date", "body") == [
        (None, "", None, "{}"),
        ("search", "A&E + 24/7", day(0), "date"),
    ]


def test_extract_date_filter_opens_only_matching_files(spark, tmp_path, monkeypatch):
    def spy_read_listed(listing_df, folder):
        opened_paths.extend(rows(listing_df, "file_path"))
        return walk.read_listed(listing_df, folder)

    feeds, opened_paths = ("beds", "weather"), []
    write_landing_folder(
        tmp_path,
        [
            landed_file_row("_1.json", feed, "", run=run)
            for feed in feeds
            for run in (0, 7)
        ],
    )
    monkeypatch.setattr("wardlens.sources.files.read_listed", spy_read_listed)
    files_df = read_landing_folder(spark, str(tmp_path), extract_date=day(7))

    assert rows(files_df, "feed", "body") == [("beds", ""), ("weather", "")]
    assert opened_paths == [(f"{feed}/{day(7)}/Norton/_1.json",) for feed in feeds]


@pytest.mark.parametrize(
    "value, is_split", [('a "quoted", text', True), ("two\nlines", False)]
)
def test_csv_file_is_split_across_partitions_unless_multiline(
    spark, tmp_path, value, is_split
):
    records = [(n, value if n == 2500 else "plain") for n in range(5000)]
    with open(tmp_path / "table.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "text"), *records])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")

    df = formats.read_external_csv(
        session, f"{tmp_path}/table.csv", "n int, text string"
    )
    assert rows(df) == records
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_checkpoint_dir_on_cluster():
    assert (
        scratch.shared_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session(master, None))


def test_staged_files_are_cleaned_up_on_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: str(tmp_path))
    with pytest.raises(InterruptedError):
        with scratch.scratch_scope(spark), scratch.briefly_staged(
            spark.range(3), "batch"
        ) as batch_df:
            scratch.stage(batch_df, "copy")
            raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_scratch_scope_cleans_up_only_its_own_staged_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    unscoped_df = scratch.stage(spark.range(2), "lasting")
    with scratch.scratch_scope(spark):
        run_concurrently(spark, [lambda: scratch.stage(spark.range(3), "passing")])
        assert list(tmp_path.rglob("*passing*"))

    assert not list(tmp_path.rglob("*passing*"))
    assert unscoped_df.count() == 2


class TestStoredTable:
    SCHEMA = "day date, n bigint"

    @pytest.fixture
    def counts(self, spark, tmp_path):
        table = stored.StoredTable(spark, str(tmp_path), self.SCHEMA, "day")
        self.add(spark, table, {0: 1, 1: 1, 2: 1}, batch_id=0)
        return table

    def add(self, spark, table, increments_by_day, batch_id):
        updates_df = literal_table(
            spark, [(day(d), n) for d, n in increments_by_day.items()], self.SCHEMA
        )
        table.merge(
            updates_df,
            lambda combined_df: combined_df.groupBy("day").agg(F.sum("n").alias("n")),
            batch_id,
        )

    def test_merge_does_not_rewrite_unaffected_partitions(
        self, spark, counts, tmp_path
    ):
        files_before = set(tmp_path.glob(f"day={day(0)}/*"))
        self.add(spark, counts, {1: 5, 3: 2}, batch_id=1)

        assert rows(counts.read()) == [
            (day(0), 1),
            (day(1), 6),
            (day(2), 1),
            (day(3), 2),
        ]
        assert set(tmp_path.glob(f"day={day(0)}/*")) == files_before
        assert not list(tmp_path.glob("_pending/*"))

    def test_small_table_writes_few_files_despite_many_shuffle_partitions(
        self, spark, tmp_path
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "20000")
        table = stored.StoredTable(session, str(tmp_path), self.SCHEMA, "day")
        table.replace(
            session.range(1000).select(
                F.lit(day(0)).alias("day"), F.col("id").alias("n")
            )
        )

        assert table.read().count() == 1000
        assert len(list(tmp_path.glob("day=*/*.parquet"))) <= 8

    def test_batch_replay_is_idempotent(self, spark, counts):
        self.add(spark, counts, {0: 1, 1: 1, 2: 1}, batch_id=0)
        assert rows(counts.read(), "n") == [(1,), (1,), (1,)]

    def test_merge_handles_date_in_julian_gregorian_cutover_gap(self, spark, counts):
        offset = (date(1582, 10, 10) - day(0)).days
        for batch_id in (1, 2):
            self.add(spark, counts, {offset: 4}, batch_id)
        assert rows(counts.read([day(offset)])) == [(day(offset), 8)]

    def test_interrupted_partition_overwrite_recovers_without_loss_or_duplicates(
        self, spark, counts, monkeypatch
    ):
        def fail_mid_overwrite(df, path, columns):
            formats.replace_partitions(df.filter(F.col("day") == day(1)), path, columns)
            formats.write_parquet(
                df.select("n").filter("false"), f"{path}/day={day(2)}"
            )
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(stored, "replace_partitions", fail_mid_overwrite)
            self.add(spark, counts, {1: 10, 2: 10}, batch_id=1)
        assert rows(counts.read(), "n") == [(1,), (11,)]

        self.add(spark, counts, {1: 10, 2: 10}, batch_id=1)
        self.add(spark, counts, {2: 100}, batch_id=2)
        counts.recover()
        assert rows(counts.read()) == [(day(0), 1), (day(1), 11), (day(2), 111)]
