"""Joins from a large table to a lookup table that has one or a few rows per key."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.hashing import deterministic_row_hash
from wardlens.sizing import fits_broadcast, shuffle_partitions, tasks_for_rows
from wardlens.sources.scratch import stage

# Optional column of a ``skewed_like`` table: the number of rows that each row represents.
WEIGHT = "row_weight"

# Shards are hash-partitioned, so several small shards per task balance better than one.
_SHARDS_PER_TASK = 4

MEMBERS_PER_SHARD = 100_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table, tolerating any amount of key skew in ``df``.

    A small lookup is broadcast to avoid a shuffle. Otherwise this falls back to ``join_salted``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, how, skewed_like)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Run a left or inner shuffle join, salting each hot key into as many shards as it needs.

    Only the lookup rows for hot keys are replicated, once per shard. Rows with a null key never
    match and are spread across all tasks.

    Detecting hot keys requires a scan of the key columns of ``df``. To avoid it, pass
    ``skewed_like``: a cheaper table with some of those columns and a similar key distribution.
    It affects only task balance, never the result.

    Spark chooses the join strategy unless ``by_hash`` requests a shuffle hash join with the lookup
    as the build side.
    """
    skew_source = df if skewed_like is None else skewed_like
    skew_keys = [key for key in keys if key in skew_source.columns]
    hot_keys = _hot_keys(skew_source, skew_keys, _shard_slot_count(df))
    return _join_shards(df, lookup, keys, how, hot_keys, by_hash)


def join_salted_by_members(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    members: DataFrame,
    members_per_shard: int = MEMBERS_PER_SHARD,
) -> DataFrame:
    """Left join on a group and a date, where ``df`` has at most one row per member and date.

    ``members`` has one row per member with its group, which is the first join key. Dates already
    distribute a group's rows, so only groups with very many members are salted. As a result, few
    lookup rows are replicated and ``df`` does not need to be counted.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), "left")
    num_shards = F.ceil(F.count("*") / members_per_shard).alias("_shards")
    large_groups = (
        members.dropna(subset=keys[0])
        .groupBy(keys[0])
        .agg(num_shards)
        .filter(F.col("_shards") > 1)
    )
    hot_keys = large_groups.orderBy(F.desc("_shards"), keys[0]).limit(
        _shard_slot_count(df)
    )
    return _join_shards(df, lookup, keys, "left", hot_keys)


def join_salted_by_counts(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    colocate_by: Sequence[str] = (),
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run a salted left join that sorts neither side, with parallelism based on the row count.

    ``key_counts`` has each key of ``df`` with its ``WEIGHT``. Rows with the same join key and
    ``colocate_by`` values share a partition, where ``prefilter`` may drop some before the join. It
    must preserve the join key and any unrecognized columns; grouping by them adds no shuffle.
    """
    keys = key_counts.drop(WEIGHT).columns
    total_rows = key_counts.agg(F.sum(WEIGHT)).first()[0]
    num_partitions = tasks_for_rows(df.sparkSession, total_rows or 0)
    num_slots = num_partitions * _SHARDS_PER_TASK
    salt = F.xxhash64(*colocate_by) if colocate_by else _row_salt(df)
    sides = _shard(
        df, lookup, keys, _hot_keys(key_counts, keys, num_slots), salt, num_slots
    )
    salted, replicated = (
        side.repartition(num_partitions, *keys, "_shard") for side in sides
    )
    joined = prefilter(salted).join(
        replicated.hint("shuffle_hash"), [*keys, "_shard"], "left"
    )
    return joined.drop("_shard")


def _shard_slot_count(df: DataFrame) -> int:
    return shuffle_partitions(df.sparkSession) * _SHARDS_PER_TASK


def _join_shards(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    by_hash: bool = False,
) -> DataFrame:
    """Join on keys and shard. ``hot_keys`` has ``_shards`` per hot key, at most a row per slot."""
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}")
    salted, replicated = _shard(
        df, lookup, keys, hot_keys, _row_salt(df), _shard_slot_count(df)
    )
    replicated = replicated.hint("shuffle_hash") if by_hash else replicated
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def _row_salt(df: DataFrame) -> Column:
    # The partition id spreads exact duplicates and, unlike rand(), is stable across retries.
    return F.xxhash64(deterministic_row_hash(df), F.spark_partition_id())


def _shard(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt: Column,
    num_slots: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a ``_shard`` and replicate each lookup row to all shards of its key."""
    skew_keys = hot_keys.drop("_shards").columns
    hot_keys = F.broadcast(hot_keys)
    num_shards = F.coalesce("_shards", F.lit(1))

    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    salted = df.join(hot_keys, skew_keys, "left").select(
        *df.columns,
        F.pmod(salt, F.when(has_null_key, num_slots).otherwise(num_shards)).alias(
            "_shard"
        ),
    )
    replicated = lookup.join(hot_keys, skew_keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_shard")
    )
    return salted, replicated


def _hot_keys(df: DataFrame, keys: list[str], num_slots: int) -> DataFrame:
    """Find keys with over 1 / ``num_slots`` of the rows. Fewer than ``num_slots`` can qualify."""
    row_count = F.sum(WEIGHT) if WEIGHT in df.columns else F.count("*")
    counts_and_total = df.groupingSets([keys, []], *keys).agg(row_count.alias("_rows"))
    top_counts = counts_and_total.orderBy(F.desc("_rows")).limit(num_slots).toArrow()
    total = max(top_counts["_rows"].to_pylist(), default=1)
    num_shards = F.ceil(F.try_divide(F.col("_rows") * num_slots, F.lit(total))).alias(
        "_shards"
    )
    candidates = df.sparkSession.createDataFrame(top_counts, counts_and_total.schema)
    return (
        candidates.dropna(subset=keys)
        .select(*keys, num_shards)
        .filter(F.col("_shards") > 1)
    )


def join_by_date(
    df: DataFrame, daily: DataFrame, date_col: str, how: str = "left"
) -> DataFrame:
    """Join to a table with at most a few rows per calendar day.

    Such a table stays small regardless of data volume (36,525 days per century), so it is
    always broadcast.
    """
    return df.join(F.broadcast(daily), date_col, how)


def flag_orphans(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    flag_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where a row's key is null or missing from the dimension.

    If the dimension is too large to broadcast, ``df`` is joined to the missing keys instead, which
    are usually few. They are computed from ``source``, the table ``df`` derives from, if given.
    """
    dim_keys = dimension.select(key).distinct()
    if fits_broadcast(dim_keys):
        joined = join_lookup(df, dim_keys.withColumn("_known", F.lit(True)), [key])
        return joined.select(*df.columns, F.isnull("_known").alias(flag_col))

    referenced_keys = (df if source is None else source).select(key).distinct()
    missing = stage(referenced_keys.join(dim_keys, key, "left_anti"), "absent-keys")
    joined = join_lookup(
        df, missing.withColumn("_absent", F.lit(True)), [key], skewed_like=source
    )
    return joined.select(
        *df.columns, (F.isnull(key) | F.isnotnull("_absent")).alias(flag_col)
    )
