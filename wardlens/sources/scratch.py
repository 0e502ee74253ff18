"""Scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources import filesystem
from wardlens.sources.formats import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PREFIX = "wardlens-"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the ``scratch_scope`` or application exits."""
    parent = _scope.get() or shared_folder(spark)
    return filesystem.create_temp_folder(spark, parent, _PREFIX + label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within the context on exit. Write any results elsewhere first."""
    with filesystem.new_folder_until_done(
        spark, shared_folder(spark), f"{_PREFIX}job"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. Downstream steps can also prune columns and plan
    joins from the table's actual size instead of an estimate.
    """
    return write_parquet(rows, f"{scratch_dir(rows.sparkSession, label)}/rows")


@contextmanager
def briefly_staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stage``, but clean up on exit so that long-running streams don't accumulate files."""
    spark = rows.sparkSession
    with filesystem.new_folder_until_done(
        spark, shared_folder(spark), _PREFIX + label
    ) as folder:
        yield write_parquet(rows, f"{folder}/rows")
