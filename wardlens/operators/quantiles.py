"""Compute exact quantiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import join_lookup
from wardlens.operators.ordering import running_total
from wardlens.sources.scratch import stage


def describe(
    df: DataFrame, value_col: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles per group, ignoring nulls.

    Quantiles are interpolated linearly. Spark's ``percentile`` keeps all of a group's distinct
    values in one task's memory; this ranks them with a distributed running total instead. Groups
    with no non-null values, or with a null in ``by``, are omitted.
    """
    non_null = df.dropna(subset=[*by, value_col])
    stats = non_null.groupBy(*by).agg(
        F.count("*").alias("value_count"),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("std_value"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    )
    stats = stage(stats, "moments")
    value_counts = non_null.groupBy(*by, value_col).agg(F.count("*").alias("_copies"))
    ranked = running_total(
        value_counts, F.col("_copies"), "_end", order=[value_col], by=by
    )

    def value_at(position: Column) -> Column:
        in_range = position.between(F.col("_end") - F.col("_copies"), F.col("_end") - 1)
        return F.max(F.when(in_range, F.col(value_col)))

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        join_lookup(ranked, stats, by, "inner")
        .groupBy(*stats.columns)
        .agg(
            *[
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ]
        )
        .select(
            *by,
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *quantiles,
            "max_value"
        )
    )
