"""Access to Parquet tables stored as ``<name>.parquet``: a file or a flat or partitioned folder."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources import filesystem
from wardlens.sources.schemas import SCHEMAS, column_names

Tables = Mapping[str, DataFrame]

# Split a backlog into micro-batches of this many files, so a restart reprocesses at most one batch.
FILES_PER_BATCH = 10_000


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of a folder's tables by name, loaded lazily with their declared schemas.

    Code that takes ``Tables`` also accepts a plain dictionary of DataFrames.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
            self._opened[name] = df.select(column_names(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def as_stored(self, names: Iterable[str]) -> Tables:
        """Read the named tables using their file schemas instead of the declared schemas."""
        return {name: self._spark.read.parquet(self._path(name)) for name in names}

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a streaming DataFrame that processes each file once."""
        reader = self._spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source needs a glob to read a single file, but globs disable partition discovery.
        is_folder = filesystem.is_folder(self._spark, self._path(name))
        df = reader.parquet(self._path(name if is_folder else f"{{{name}}}"))
        return df.select(column_names(name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Passing the rows as Arrow avoids a Python worker and gives the optimizer a known size.
    """
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def publish_views(views: Tables) -> None:
    """Create or replace a temporary view for each named DataFrame."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_stored(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[str] = ("*",),
    database: str | None = None,
) -> DataFrame:
    """Create or replace a view that selects ``columns`` (SQL expressions) from a Parquet table.

    The view is temporary unless ``database`` is given, in which case it is registered in the
    catalog shared with other sessions and dashboards. Each query lists the files again, so the
    view reflects later rewrites.
    """
    view_name = f"{database}.{name}" if database else name
    escaped_path = filesystem.qualify_path(spark, path).replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {view_name} "
        f"AS SELECT {', '.join(columns)} FROM parquet.`{escaped_path}`"
    )
    return spark.table(view_name)
