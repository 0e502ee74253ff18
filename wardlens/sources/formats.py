"""Lossless CSV and Parquet readers and writers for partitioned and unpartitioned tables."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from wardlens.sources import filesystem

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        # Multiline CSV files are not splittable, so limit their size.
        "maxRecordsPerFile": 2_000_000,
    },
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Matches a CSV line with no unterminated quoted fields.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_WHOLE_CSV_LINE = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"


def _overwrite_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        rows.write.format(file_format)
        .options(**_WRITE_OPTIONS[file_format])
        .mode("overwrite")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV with a header. If no schema is given, it is inferred with an extra scan.

    A header or value that does not match the schema raises an error instead of becoming null.

    Files are splittable only if no value contains a line break. If ``line_breaks`` is None,
    multiline values are detected with a quick parallel scan.
    """
    if line_breaks is None:
        quoted_lines = spark.read.text(path).where(F.col("value").contains('"'))
        line_breaks = not quoted_lines.where(
            ~F.col("value").rlike(_WHOLE_CSV_LINE)
        ).isEmpty()
    reader = spark.read.options(
        **_CSV_DIALECT,
        multiLine=line_breaks,
        mode="FAILFAST",
        enforceSchema=False,
        # Blank fields are always null. A unique null sentinel preserves "" as an empty string.
        nullValue=uuid4().hex,
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_external_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like ``read_csv``, but accept the '.0' that pandas adds to integers in columns with nulls."""
    fields = StructType.fromDDL(schema)
    int_types = {
        f.name: f.dataType for f in fields if isinstance(f.dataType, IntegralType)
    }
    raw_fields = [
        StructField(f.name, StringType()) if f.name in int_types else f for f in fields
    ]

    def to_int(name: str) -> Column:
        text, dtype = F.col(name), int_types[name]
        parse_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a whole number: "), text)
        )
        without_zeros = F.regexp_replace(text, r"\.0+\z", "").try_cast(dtype)
        return F.when(
            text != "", F.coalesce(text.try_cast(dtype), without_zeros, parse_error)
        )

    return read_csv(spark, path, StructType(raw_fields)).withColumns(
        {c: to_int(c) for c in int_types}
    )


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Overwrite a CSV table and read it back, decompressing codecs such as 'gzip' automatically."""
    _overwrite_writer(rows, "csv").option("compression", compression).save(path)
    return read_csv(rows.sparkSession, path, rows.schema, line_breaks=True)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    _overwrite_writer(rows, "parquet").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite both ``<name>.parquet`` and ``<name>.csv``, computing the rows only once."""
    written = write_parquet(rows, f"{folder}/{name}.parquet")
    _overwrite_writer(written, "csv").save(f"{folder}/{name}.csv")
    return written


def replace_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = _overwrite_writer(rows, file_format).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**options).partitionBy(*columns).save(path)


@contextmanager
def open_partitions(spark: SparkSession, at_once: int) -> Iterator[None]:
    """Temporarily allow at least ``at_once`` concurrent file writers per task to avoid a sort."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(at_once, int(previous_limit)))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def write_snapshots(
    rows: DataFrame, path: str, file_format: str, empty_dates: Iterable[date] = ()
) -> None:
    """Write snapshots partitioned by ``extract_date``, overwriting only the dates in ``rows``.

    ``empty_dates`` lists extracts that returned no rows; their existing snapshots are cleared.
    """
    replace_partitions(rows, path, ["extract_date"], file_format)
    empty_snapshot = rows.drop("extract_date").where(F.lit(False))
    for extract_date in empty_dates:
        partition_path = f"{path}/extract_date={extract_date}"
        if filesystem.exists(rows.sparkSession, partition_path):
            _overwrite_writer(empty_snapshot, file_format).save(partition_path)


def read_snapshots(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read all snapshots under a path. Filtering on ``extract_date`` prunes partitions."""
    if file_format == "csv":
        snapshots = read_csv(spark, path, schema, line_breaks=True)
    else:
        snapshots = spark.read.schema(schema).format(file_format).load(path)
    return snapshots.select(StructType.fromDDL(schema).names)
