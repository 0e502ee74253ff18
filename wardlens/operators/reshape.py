"""Reshape DataFrames: pivots, unions and deduplication by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_max_aggregates(
    label: str, value: str, columns: Mapping[str, str | int]
) -> list[Column]:
    """Build long-to-wide pivot aggregates: each of ``columns`` gets the max value for its label.

    This needs one shuffle where ``pivot`` needs two, and unused columns are pruned.
    """
    return [
        F.max(F.when(F.col(label) == pivot_value, F.col(value))).alias(column)
        for column, pivot_value in columns.items()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def records(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs from mappings of field names to columns or literals."""
    return F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
            for row in rows
        ]
    )


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute several rows of global aggregates in a single scan, even if the input is empty."""
    return df.agg(records(rows).alias("rows")).select(F.inline("rows"))


def keep_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns per key, with nulls lowest.

    Partial aggregation runs before the shuffle, so a key with millions of versions shuffles one
    row per task. A ``row_number`` window would send every version to the same task.
    """
    max_struct = F.max(F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(max_struct, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )
