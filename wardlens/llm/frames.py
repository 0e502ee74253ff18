"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.joins import WEIGHT, join_lookup, join_salted
from wardlens.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle file cleanup, unless the session already configures it.

    Otherwise Spark keeps shuffle files until garbage collection, so a multi-step job would hold
    several copies of the corpus on disk.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    with dropping_shuffle_files(df.sparkSession):
        return stage(df, label)


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a staged table of its groups, which may be heavily skewed.

    ``groups.size`` holds each group's row count, so hot keys can be salted without another pass.
    Skew is detected on the first join key only, which should be a narrow column.
    """
    return join_lookup(
        df, groups, keys, how, skewed_like=_get_group_weights(groups, keys[0])
    )


def shuffle_hash_join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_skewed_groups``, but always use a shuffle hash join, which avoids a sort."""
    return join_salted(
        df, groups, keys, how, _get_group_weights(groups, keys[0]), by_hash=True
    )


def _get_group_weights(groups: DataFrame, key: str) -> DataFrame:
    return groups.select(key, F.col("size").alias(WEIGHT))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow per-document table before joining it to the texts.

    Each task builds a hash table from its partition, so the texts are never sorted. The hint also
    prevents broadcasting the table, which grows with the corpus.
    """
    return df.hint("shuffle_hash")


def pack_row_struct(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct so they can't collide with working columns."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_row_struct(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, overwriting columns of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return df.select(*columns.values())
