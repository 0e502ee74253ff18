"""Extract a directory of bed-return workbooks into one long-format table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest.cleaning import extraction_summary
from wardlens.ingest.sheets import STANDARD_LAYOUT, SheetLayout, unpivot_cells
from wardlens.operators.joins import join_lookup
from wardlens.operators.reshape import records
from wardlens.session import run_concurrently
from wardlens.sources.files import read_workbook_folder
from wardlens.sources.formats import write_csv, write_parquet
from wardlens.sources.scratch import stage
from wardlens.sources.xlsx import unpack_workbooks

# Sheets extracted from each bed-return workbook by default.
DEFAULT_SHEETS = (
    "Total G&A beds",
    "Adult G&A beds",
    "Adult critical care",
    "Flu",
    "RSV",
)


def filter_xlsx_files(files: DataFrame) -> DataFrame:
    """Return the files whose path ends in '.xlsx'."""
    return files.filter(F.col("file_path").endswith(".xlsx"))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each file's digest, its number of copies and the path kept by deduplication."""
    digests = stage(_compute_digests(files), "digests")
    return join_lookup(
        digests, _group_by_digest(digests), ["content_sha256"], "inner"
    ).select(
        *digests.columns,
        "copies",
        "kept_path",
        (F.col("file_path") == F.col("kept_path")).alias("is_kept"),
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by content. The aggregation shuffles digests rather than file bytes."""
    kept_paths = _group_by_digest(_compute_digests(files)).select(
        F.col("kept_path").alias("file_path")
    )
    return files.join(kept_paths, "file_path", "left_semi")


def _compute_digests(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path",
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("content_sha256"),
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("content_sha256").agg(
        F.count("*").alias("copies"), F.min("file_path").alias("kept_path")
    )


def scan_workbooks(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Parse each workbook once and propagate any ``error`` to all rows from that file."""
    entries = stage(unpack_workbooks(files, sheets), "cells")
    errors = (
        entries.dropna(subset="error")
        .groupBy("file_path")
        .agg(F.min("error").alias("error"))
    )
    return join_lookup(
        entries.drop("error"), stage(errors, "damaged-files"), ["file_path"]
    )


def filled_cells(scanned: DataFrame) -> DataFrame:
    """Filter ``scan_workbooks`` output to the cells of files that parsed without errors."""
    return scanned.filter(F.isnotnull("row_idx") & F.isnull("error")).drop("error")


def audit_sheets(
    scanned: DataFrame,
    sheets: Sequence[str] = DEFAULT_SHEETS,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Report the extraction status and any failure reason per scanned file and requested sheet.

    This is a single aggregation, so it can also consume ``unpack_workbooks`` output without
    staging it first.
    """
    error = F.min("error")

    def build_sheet_stats(sheet: str) -> dict[str, Column | str]:
        on_sheet = F.col("sheet") == sheet
        row = F.when(on_sheet, F.col("row_idx"))
        cell_count = F.when(F.bool_or(on_sheet) & error.isNull(), F.count(row))
        return {
            "sheet": sheet,
            "filled_cells": cell_count,
            "rows": F.zeroifnull(F.max(row) + 1),
        }

    failures = {
        "unreadable_file": (F.col("error").isNotNull(), F.col("error")),
        "missing_sheet": (
            F.col("filled_cells").isNull(),
            "No tab has exactly this name",
        ),
        "too_short": (
            F.col("rows") <= layout.label_row,
            "The sheet ends above its label row",
        ),
    }
    status = F.coalesce(
        *[F.when(cond, name) for name, (cond, _) in failures.items()], F.lit("ok")
    )
    detail = F.coalesce(*[F.when(cond, message) for cond, message in failures.values()])
    return (
        scanned.groupBy("file_path")
        .agg(
            error.alias("error"),
            records(map(build_sheet_stats, sheets)).alias("sheets"),
        )
        .select("file_path", "error", F.inline("sheets"))
        .withColumns({"status": status, "detail": detail})
        .select("file_path", "sheet", "status", "filled_cells", "detail")
    )


def extract_files(
    files: DataFrame,
    output_dir: str,
    sheets: Sequence[str] = DEFAULT_SHEETS,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Deduplicate and extract the workbooks, and return the written long-format table.

    Overwrites ``extracted.csv``, ``extracted.parquet``, ``extraction_summary.csv`` and
    ``skipped_sheets.csv``, which records why each failed file or sheet was skipped.
    """
    scanned = scan_workbooks(deduplicate_files(filter_xlsx_files(files)), sheets)
    cells = filled_cells(scanned).withColumnRenamed("file_path", "file_name")
    readings = unpivot_cells(cells, layout).drop("sheet", "row_idx", "col_idx")
    extracted = write_parquet(
        readings.withColumnRenamed("file_name", "file_path"),
        f"{output_dir}/extracted.parquet",
    )
    skipped = audit_sheets(scanned, sheets, layout).filter(F.col("status") != "ok")
    summary = extraction_summary(extracted)
    run_concurrently(
        files.sparkSession,
        [
            lambda: write_csv(extracted, f"{output_dir}/extracted.csv"),
            lambda: write_csv(summary, f"{output_dir}/extraction_summary.csv"),
            lambda: write_csv(skipped, f"{output_dir}/skipped_sheets.csv"),
        ],
    )
    return extracted


def extract_folder(
    spark: SparkSession,
    workbook_dir: str,
    output_dir: str,
    sheets: Sequence[str] = DEFAULT_SHEETS,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Extract bed metrics from all XLSX files under a directory into one long-format table."""
    return extract_files(
        read_workbook_folder(spark, workbook_dir), output_dir, sheets, layout
    )


def find_unused_sheets(scanned: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the unreadable files and the sheets that contributed no rows to ``readings``."""
    is_unreadable = F.isnotnull("error")
    candidates = scanned.filter(
        F.isnull("row_idx") & (is_unreadable | F.isnotnull("sheet"))
    ).select(
        "file_path",
        F.when(~is_unreadable, F.col("sheet")).alias("sheet"),
        F.when(is_unreadable, "unreadable_file")
        .otherwise("no_known_figures")
        .alias("status"),
        F.coalesce("error", F.lit("No cell stands under a dated, known label")).alias(
            "detail"
        ),
    )
    used_sheets = readings.select("file_path", "sheet").distinct()
    return candidates.distinct().join(used_sheets, ["file_path", "sheet"], "left_anti")
