"""Reshape bed-return sheets (dates in columns, trusts in rows) from a table of cells.

Data is keyed by row or column within a sheet rather than by sheet alone, so a very large file is
distributed across tasks and doesn't cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.parsing import strip_white_space
from wardlens.ingest.cleaning import coerce_numeric, is_summary_row, is_unidentified
from wardlens.operators.reshape import pivot_max_aggregates

SHEET_KEYS = ["file_name", "sheet"]
ROW_KEYS = [*SHEET_KEYS, "row_idx"]
COLUMN_KEYS = [*SHEET_KEYS, "col_idx"]


@dataclass(frozen=True)
class SheetLayout:
    """Zero-based row and column indices of a sheet's headers and data."""

    date_row: int = 13
    label_row: int = 14
    first_body_row: int = 15
    region_col: int = 1
    code_col: int = 3
    name_col: int = 4
    first_value_col: int = 5

    @property
    def identity_cols(self) -> dict[str, int]:
        """The index of each column that identifies a trust."""
        return {
            "region_name": self.region_col,
            "trust_code": self.code_col,
            "trust_name": self.name_col,
        }

    def in_body(self) -> Column:
        """Return a predicate for cells below the header."""
        return F.col("row_idx") >= self.first_body_row

    def in_value_columns(self) -> Column:
        """Return a predicate for cells to the right of the identity columns."""
        return F.col("col_idx") >= self.first_value_col


STANDARD_LAYOUT = SheetLayout()


def resolve_headers(
    cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the date and metric of every value column that has both.

    A date appears only above the first column for that day, so it is forward-filled; text cells
    aren't treated as dates. The window covers only the header, which the file format limits to
    16,384 cells per row.
    """
    row = F.col("row_idx")
    header = cells.filter(
        row.isin(layout.date_row, layout.label_row) & layout.in_value_columns()
    )
    fill_window = Window.partitionBy(*SHEET_KEYS).orderBy("col_idx")
    last_date = F.last(
        F.when(row == layout.date_row, F.col("cell_date")), ignorenulls=True
    )
    return (
        header.withColumn("report_date", last_date.over(fill_window))
        .filter((row == layout.label_row) & F.col("report_date").isNotNull())
        .select(
            *COLUMN_KEYS,
            "report_date",
            strip_white_space(F.col("cell_text")).alias("metric_label")
        )
        .filter(F.col("metric_label") != "")
        .withColumn("metric", F.concat_ws("_", "sheet", "metric_label"))
    )


def classify_rows(cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return each body row's identifiers and kind: 'empty', 'total', 'unidentified' or 'trust'."""
    has_value = F.col("cell_text").isNotNull() | F.col("cell_date").isNotNull()
    value_count = F.count_if(layout.in_value_columns() & has_value).alias("value_cells")
    row_kind = (
        F.when(F.col("value_cells") == 0, "empty")
        .when(is_summary_row(), "total")
        .when(is_unidentified(), "unidentified")
        .otherwise("trust")
    )
    rows = (
        cells.filter(layout.in_body())
        .groupBy(*ROW_KEYS)
        .agg(*_pivot_identity_columns(layout), value_count)
    )
    return rows.withColumn("row_kind", row_kind)


def unpivot_cells(cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per numeric cell that has a trust name, report date and metric label."""
    return coerce_numeric(label_cells(cells, layout), "raw_value", "value")


def label_cells(cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT) -> DataFrame:
    """Like ``unpivot_cells``, but keep non-numeric cells and leave ``raw_value`` unparsed."""
    body = cells.filter(layout.in_body())
    named_rows = (
        body.filter(F.col("col_idx").isin(*layout.identity_cols.values()))
        .groupBy(*ROW_KEYS)
        .agg(*_pivot_identity_columns(layout))
        .filter(F.col("trust_name").isNotNull())
    )
    return (
        body.filter(layout.in_value_columns())
        .withColumnRenamed("cell_text", "raw_value")
        .join(resolve_headers(cells, layout), COLUMN_KEYS)
        .join(named_rows, ROW_KEYS)
        .select(
            *ROW_KEYS,
            "col_idx",
            "report_date",
            *layout.identity_cols,
            "metric",
            "raw_value"
        )
    )


def _pivot_identity_columns(layout: SheetLayout) -> list[Column]:
    return pivot_max_aggregates("col_idx", "cell_text", layout.identity_cols)
