"""Distributed listing and reading of the files under a folder.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot.
Raw downloads can include both, and every file must be loaded or reported. Tasks therefore use
Arrow file systems directly, and the file listing is never collected to the driver.
"""

import math
import sys
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import TypeAlias

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sizing import shuffle_partitions
from wardlens.sources import filesystem
from wardlens.sources.tables import literal_table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The folder names to traverse at each level below the root, or None for all.
Levels: TypeAlias = Sequence[Collection[str] | None]

LISTING_SCHEMA = "file_path string, size_bytes bigint"

# Hadoop auxiliary files: success markers, checksums and incomplete copies.
_MARKER = r"(\A|/)(_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_)\z"

# Number of levels at which folders are repartitioned. Below that, each task lists recursively.
_SHARED_LEVELS = 2

_BYTES_PER_TASK = 32 * 2**20
_OPENING_COST_BYTES = 2**17


def list_files(
    spark: SparkSession, folder: str, level_filters: Levels = ()
) -> DataFrame:
    """List the relative ``file_path`` and ``size_bytes`` of every file under a folder.

    With ``level_filters``, only the matching subfolders are traversed and their files listed.
    """
    root = filesystem.qualify_path(spark, folder)
    if not filesystem.is_folder(spark, root):
        raise FileNotFoundError(f"There is no folder {folder}")

    entries = literal_table(spark, [("", None)], LISTING_SCHEMA)
    for depth in range(max(len(level_filters), _SHARED_LEVELS)):
        entries = entries.mapInArrow(
            partial(_expand_folders, root, False), LISTING_SCHEMA
        )
        if depth < len(level_filters):
            entries = entries.filter(F.isnull("size_bytes"))
            if level_filters[depth] is not None:
                folder_name = F.substring_index("file_path", "/", -1)
                entries = entries.filter(folder_name.isin(*level_filters[depth]))
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    files = entries.mapInArrow(partial(_expand_folders, root, True), LISTING_SCHEMA)
    return files.filter(F.isnotnull("size_bytes") & ~F.col("file_path").rlike(_MARKER))


def read_listed(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files in a materialized listing into ``file_path`` and ``file_bytes`` columns."""
    spark = listing.sparkSession
    cost_bytes = (
        listing.agg(F.sum(F.col("size_bytes") + _OPENING_COST_BYTES)).first()[0] or 1
    )
    num_tasks = min(math.ceil(cost_bytes / _BYTES_PER_TASK), shuffle_partitions(spark))
    read_partition = partial(_read_files, filesystem.qualify_path(spark, folder))
    paths = listing.select("file_path").repartitionByRange(num_tasks, "file_path")
    return paths.mapInArrow(read_partition, "file_path string, file_bytes binary")


def _filesystem_at(root: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop path."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem("/" + rest.lstrip("/"), fs.LocalFileSystem())
    authority, _, path = rest.removeprefix("//").partition("/")
    base_fs, base = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs.SubTreeFileSystem(f"{base.rstrip('/')}/{path}", base_fs)


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row, identified by a null ``size_bytes``, with the folder's entries."""
    file_system = _filesystem_at(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in batch.filter(batch["size_bytes"].is_null())[
            "file_path"
        ].to_pylist():
            infos = file_system.get_file_info(
                fs.FileSelector(folder, recursive=recursive)
            )
            yield pa.record_batch(
                [[f.path for f in infos], [f.size for f in infos]], batch.schema
            )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = _filesystem_at(root)
    for batch in batches:
        for path in sorted(batch["file_path"].to_pylist()):
            with file_system.open_input_stream(path, compression=None) as file:
                yield pa.record_batch(
                    {"file_path": [path], "file_bytes": [file.read()]}
                )
