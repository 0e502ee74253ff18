"""Time series operators.

Except for ``with_trailing_rows``, the windows here expect one row per key and day. Window partition
size is then bounded by the number of days, regardless of the raw report volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK, date_sequence


def calendar_window(by: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window whose ``rangeBetween`` offsets count calendar days, even missing ones."""
    return Window.partitionBy(*by).orderBy(F.unix_date(date_col))


def value_at_day_offset(column: str, days: int, window: WindowSpec) -> Column:
    """Return the value exactly ``days`` later (earlier if negative), or null for a missing day."""
    return F.max(column).over(window.rangeBetween(days, days))


def explode_week_to_days(
    weekly_df: DataFrame, start_col: str, output_col: str
) -> DataFrame:
    """Explode each row into the seven dates starting at ``start_col`` to avoid a range join."""
    return weekly_df.withColumn(
        output_col, F.explode(date_sequence(start_col, DAYS_PER_WEEK))
    )


def within_history(date: Column, as_of: Column, days: int) -> Column:
    """Check whether a date is between ``as_of - days`` and ``as_of``, inclusive."""
    return date.between(F.date_sub(as_of, days), as_of)


def summarize_runs(
    daily_df: DataFrame, by: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each run of consecutive days into one row with ``start_date`` and ``end_date``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(date_col))
    return (
        daily_df.withColumn("_run", F.unix_date(date_col) - row_number)
        .groupBy(*by, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            *aggregates
        )
        .drop("_run")
    )


def gap_before(position_col: str, by: Sequence[str]) -> Column:
    """Count the missing positions immediately before each row. Positions are 1-based."""
    previous = F.lag(position_col).over(Window.partitionBy(*by).orderBy(position_col))
    return F.col(position_col) - F.zeroifnull(previous) - 1


def longest_gap(
    max_gap_before: Column, last_position: Column, num_positions: Column
) -> Column:
    """Return the length of a group's longest gap, including the gap after its last row."""
    return F.greatest(max_gap_before, num_positions - F.zeroifnull(last_position)).cast(
        "bigint"
    )


def with_trailing_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    block: Column | None = None,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``reach`` rows within a group.

    ``block`` optionally splits each group into contiguous ranges that are sorted independently.
    Only the first and last ``reach`` rows of each block are shuffled to a single task, to compute
    the leading rows. The result matches a plain window, and evaluation stays lazy.
    """
    group_window = Window.partitionBy(*by).orderBy(*order)
    if block is None:
        return rows.withColumns(dict(columns(group_window)))

    block_window = Window.partitionBy(*by, "_block").orderBy(*order)
    is_head = F.col("_opens")
    is_tail = F.col("_closes")
    flagged = rows.withColumn("_block", block).withColumns(
        {
            "_opens": F.row_number().over(block_window) <= reach,
            "_closes": F.lead(F.lit(True), reach).over(block_window).isNull(),
        }
    )
    body = flagged.withColumns(dict(columns(block_window))).filter(~is_head)
    head = (
        flagged.filter(is_head | is_tail)
        .withColumns(dict(columns(group_window)))
        .filter(is_head)
    )
    return body.unionByName(head).drop("_block", "_opens", "_closes")
