"""Parquet tables with in-place updates and crash recovery."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.functions.calendar import is_among
from wardlens.functions.hashing import deterministic_row_hash
from wardlens.operators.clustering import cluster
from wardlens.sizing import tasks_for
from wardlens.sources import filesystem
from wardlens.sources.formats import replace_partitions, write_parquet

Transform = Callable[[DataFrame], DataFrame]

_UNNUMBERED, _SEED = "update", "seed"
_BYTES_PER_FILE = 64 * 2**20


class _Journal:
    """A write-ahead log that fully stages new data before ``install`` commits it to the table."""

    def __init__(
        self, spark: SparkSession, folder: str, install: Callable[[str, str], None]
    ):
        self._spark = spark
        self._folder = folder
        self._install = install

    def write(self, rows: DataFrame, label: str, **options: str) -> None:
        with filesystem.new_folder_until_done(
            self._spark, self._folder, label, keep_on_failure=True
        ) as entry_path:
            rows.write.options(**options).parquet(f"{entry_path}/rows")
            filesystem.touch(self._spark, f"{entry_path}/ready")
            self._complete(entry_path, label)

    def recover(self) -> None:
        for name in filesystem.list_names(self._spark, self._folder):
            entry_path = f"{self._folder}/{name}"
            markers = filesystem.list_names(self._spark, entry_path)
            if "ready" in markers and "done" not in markers:
                self._complete(entry_path, label=name.partition(".")[0])

    def _complete(self, entry_path: str, label: str) -> None:
        self._install(f"{entry_path}/rows", label)
        filesystem.touch(self._spark, f"{entry_path}/done")


class WholeTable:
    """A single-writer table at ``<folder>/<name>.parquet`` that is always overwritten in full.

    New data is first staged under ``<folder>/_pending``, so it can be derived from the existing
    data and a complete copy always exists. Opening the table completes any interrupted overwrite.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._path = f"{folder}/{name}.parquet"
        self._journal = _Journal(spark, f"{folder}/_pending/{name}", self._install)
        self._journal.recover()

    def read(self) -> DataFrame:
        """Read the table."""
        return self._spark.read.parquet(self._path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self._journal.write(rows, _UNNUMBERED)
        return self.read()

    def _install(self, staged_path: str, _label: str) -> None:
        write_parquet(self._spark.read.parquet(staged_path), self._path)


class StoredTable:
    """A single-writer partitioned table whose updates rewrite only the affected partitions.

    Partition overwrites are not atomic, so each update first stages its data under ``_pending``.
    If the job is interrupted during the overwrite, the next write completes it from that data.

    The partition column must be non-null and low-cardinality, e.g. days, months or hash buckets.
    """

    _WRITE_OPTIONS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition = partition
        self._journal = _Journal(spark, f"{path}/_pending", self._install)
        filesystem.make_folder(spark, path)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        rows = self._read(self._path)
        return (
            rows
            if partitions is None
            else rows.filter(is_among(self._partition, partitions))
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the sorted distinct partition values in ``rows``."""
        return sorted(
            row[0] for row in rows.select(self._partition).distinct().collect()
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite entire partitions with ``rows``, which must not be derived from this table."""
        self.recover()
        self._write(rows, _UNNUMBERED)

    def seed(self, rows: DataFrame, reducer: Transform) -> None:
        """Merge the initial data into the table. Once applied, later calls are no-ops."""
        self.recover()
        if not self._is_applied(_SEED):
            self._write(reducer(self._combine(self.read(), rows)), _SEED)

    def merge(
        self, changes: DataFrame, reducer: Transform, batch_id: int | None = None
    ) -> list:
        """Merge ``changes`` into the table and return the affected partitions.

        ``reducer`` reduces existing and new rows to one per key. If the merge is not idempotent,
        as with sums, pass ``batch_id`` so that each batch is applied exactly once.
        """
        partitions = self.partitions_of(changes)
        self.update(
            partitions, lambda target: reducer(self._combine(target, changes)), batch_id
        )
        return partitions

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``changes``, replacing any existing rows with the same non-null key."""
        changes = changes.select(self._schema.names)
        self.update(
            self.partitions_of(changes),
            lambda target: target.join(changes, list(keys), "left_anti").unionByName(
                changes
            ),
        )

    def update(
        self, partitions: Sequence, updater: Transform, batch_id: int | None = None
    ) -> None:
        """Rewrite partitions by applying ``updater``, which must not leave any of them empty."""
        self.recover()
        label = _UNNUMBERED if batch_id is None else f"batch-{batch_id}"
        if partitions and not self._is_applied(label):
            self._write(updater(self.read(partitions)), label)

    def recover(self) -> None:
        """Complete any interrupted update. Call this before deriving changes from ``read``."""
        self._journal.recover()

    def _combine(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        return target.unionByName(changes.select(self._schema.names))

    def _is_applied(self, label: str) -> bool:
        return filesystem.exists(self._spark, f"{self._path}/_applied/{label}")

    def _write(self, rows: DataFrame, label: str) -> None:
        self._journal.write(
            rows.select(self._schema.names), label, **self._WRITE_OPTIONS
        )

    def _install(self, staged_path: str, label: str) -> None:
        rows = self._read(staged_path)
        # Range partitioning keeps a small partition in one task and splits large ones as needed.
        num_tasks = tasks_for(rows, _BYTES_PER_FILE)
        balanced = rows.repartitionByRange(
            num_tasks, self._partition, deterministic_row_hash(rows)
        )
        self._swap_in(balanced, label)

    def _swap_in(self, rows: DataFrame, label: str) -> None:
        replace_partitions(rows, self._path, [self._partition], **self._WRITE_OPTIONS)
        if label != _UNNUMBERED:
            filesystem.touch(self._spark, f"{self._path}/_applied/{label}")

    def _read(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(path)
            .select(self._schema.names)
        )


class ClusteredTable(StoredTable):
    """A ``StoredTable`` that minimizes data passes, for tables about as large as their input.

    A merge shuffles once, range partitioning on the partition column and ``cluster_by``, both of
    which must be part of the key. Each task then reduces and writes its range. Other writes
    preserve the input partitioning. For ``label``, see ``cluster``.

    Writes to an empty table cannot lose data, so they bypass ``_pending`` unless they have a batch
    ID. An interrupted ``seed`` is therefore merged again, so its ``reducer`` must be idempotent.
    """

    _WRITE_OPTIONS = {"compression": "zstd"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        cluster_by: str,
        label: str | None = None,
    ):
        super().__init__(spark, path, schema, partition)
        self._cluster = partial(cluster, by=[partition, cluster_by], label=label)

    def _combine(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        return self._cluster(super()._combine(target, changes))

    def _write(self, rows: DataFrame, label: str) -> None:
        if label in (_UNNUMBERED, _SEED) and self._is_empty():
            self._swap_in(rows.select(self._schema.names), label)
        else:
            super()._write(rows, label)

    def _install(self, staged_path: str, label: str) -> None:
        self._swap_in(self._read(staged_path), label)

    def _is_empty(self) -> bool:
        names = filesystem.list_names(self._spark, self._path)
        return not any(name.startswith(f"{self._partition}=") for name in names)
