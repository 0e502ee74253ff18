"""Test that clustering preserves all rows, including when an interrupted write is retried."""

import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import rows
from wardlens.operators.clustering import MAX_NUMBERED_LABELS, cluster
from wardlens.sources import formats, stored
from wardlens.sources.tables import literal_table

SCHEMA = "day date, code string, n bigint"
MANY_LABELS = [str(n) for n in range(MAX_NUMBERED_LABELS + 5)]


@pytest.mark.parametrize(
    "labels", [[], [None], ["a", "", None, "A", "a "], MANY_LABELS]
)
def test_clustering_preserves_all_rows(spark, labels):
    records = [(label, n / 2, n % 3) for n, label in enumerate(labels * 2)]
    df = literal_table(spark, records, "label string, value double, key int")
    assert rows(cluster(df, ["key"], "label")) == rows(df)


def test_retrying_interrupted_seed_and_merge_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    def fail_after_partial_write(df, path, partition_columns, **_):
        formats.replace_partitions(
            df.filter(F.col("day") == day(0)), path, partition_columns
        )
        formats.write_parquet(df.drop("day").filter("false"), f"{path}/day={day(1)}")
        raise InterruptedError

    def aggregate_max(df):
        return df.groupBy("day", "code").agg(F.max("n").alias("n"))

    table = stored.ClusteredTable(spark, str(tmp_path), SCHEMA, "day", "code")
    for write, code in ((table.seed, "a"), (table.merge, "b")):
        changes = literal_table(spark, [(day(0), code, 1), (day(1), code, 2)], SCHEMA)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(stored, "replace_partitions", fail_after_partial_write)
            write(changes, aggregate_max)
        write(changes, aggregate_max)

    assert rows(table.read()) == [
        (day(d), code, d + 1) for d in (0, 1) for code in "ab"
    ]
