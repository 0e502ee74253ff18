"""Base class and shared helpers for live tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.sources import filesystem
from wardlens.sources.formats import replace_partitions
from wardlens.sources.stored import StoredTable


class LiveTable(ABC):
    """A stored table that is updated incrementally by a streaming query.

    The folder holds the table, its intermediate state and the checkpoint, so a job restarted on
    the same folder resumes where the last one stopped. Spark replays interrupted micro-batches,
    so ``apply`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Unlike in ``apply``, these steps push down to the scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def follow(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the query, block until it terminates, and return the table."""
        self.start(stream, interval).awaitTermination()
        return self.read()

    def table(self, name: str, schema: str, partition_col: str) -> StoredTable:
        """Open one of the tables in this job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_col)

    def lasting_number(self, name: str, default_factory: Callable[[], int]) -> int:
        """Return an integer setting for the state layout, persisting it on the first run."""
        setting_dir = f"{self.folder}/settings/{name}"
        if not filesystem.list_names(self.spark, setting_dir):
            filesystem.touch(self.spark, f"{setting_dir}/{default_factory():d}")
        return int(filesystem.list_names(self.spark, setting_dir)[0])

    def append_once(
        self, name: str, df: DataFrame, partition_col: str, batch_id: int
    ) -> None:
        """Append a batch idempotently: a replay overwrites the same ``batch_id`` partitions."""
        with_batch_id = df.withColumn("batch_id", F.lit(batch_id))
        replace_partitions(
            with_batch_id, f"{self.folder}/{name}", [partition_col, "batch_id"]
        )


def distinct_dates(batch: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates. Dates have low cardinality, so the result is small."""
    return [row[0] for row in batch.select(column).distinct().collect()]


def month_starts(dates: Iterable[date]) -> list[date]:
    """Return the sorted, distinct month start dates for the given dates."""
    return sorted({day.replace(day=1) for day in dates})
