"""Running totals, row numbers and ranks over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import join_lookup
from wardlens.sources.scratch import stage


def running_total(
    rows: DataFrame,
    value: Column,
    name: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into
    blocks that are summed in parallel, and only the block subtotals are combined in one task.
    ``order`` must be unique within a group.
    """
    blocks = rows.repartitionByRange(*by, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    # Range boundaries can differ between evaluations, so materialize the blocks for both uses.
    blocks = stage(blocks, "ordered-blocks").withColumn(
        "_part", F.struct(*by, "_block")
    )

    preceding_blocks = (
        Window.partitionBy(*[F.col("_part")[column] for column in by])
        .orderBy("_part._block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy("_part")
        .agg(F.sum(value).alias("_subtotal"))
        .select("_part", F.sum("_subtotal").over(preceding_blocks).alias("_carried"))
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.zeroifnull("_carried") + F.zeroifnull(F.sum(value).over(window))
    return blocks.join(block_offsets, "_part").select(*rows.columns, total.alias(name))


def number_rows(
    rows: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers starting at 1 within each group, for groups of any size."""
    return running_total(rows, F.lit(1), name, order, by)


def rank_within(
    rows: DataFrame,
    score: Column,
    name: str,
    by: Sequence[str],
    dense: bool = False,
    large_groups: bool = False,
) -> DataFrame:
    """Rank each group's rows from 1, highest score first and nulls last.

    Ties share a rank and leave a gap after it, unless ``dense``. With ``large_groups`` no group is
    sorted in one task: its distinct scores are ranked by a running total and joined back.
    """
    if not large_groups:
        window = Window.partitionBy(*by).orderBy(score.desc_nulls_last())
        return rows.withColumn(
            name, (F.dense_rank() if dense else F.rank()).over(window)
        )

    scored = stage(rows.withColumn("_score", score), "scores")
    ties = scored.groupBy(*by, "_score").agg(
        (F.lit(1) if dense else F.count("*")).alias("_places")
    )
    ties = running_total(
        ties, F.col("_places"), "_last", [F.desc_nulls_last("_score")], by
    )
    join_key = F.struct(*by, "_score").alias("_tie")
    ranks = ties.select(
        join_key, (F.col("_last") - F.col("_places") + 1).cast("int").alias(name)
    )
    ranked = join_lookup(
        scored.select("*", join_key), stage(ranks, "ranks"), ["_tie"], "inner"
    )
    return ranked.select(*rows.columns, name)
