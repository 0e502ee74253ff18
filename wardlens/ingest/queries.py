"""Ingestion jobs over a directory of tables. ``output_dir`` defaults to a scratch directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest import cleaning, feeds, landing, workbooks
from wardlens.ingest.sheets import (
    STANDARD_LAYOUT,
    SheetLayout,
    classify_rows,
    resolve_headers,
    unpivot_cells,
)
from wardlens.sources.scratch import scratch_dir
from wardlens.sources.tables import TableFolder
from wardlens.sources.xlsx import unpack_workbooks


def ingest_all_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three landed feeds into date-partitioned snapshots and return the run summary."""
    landed_files = TableFolder(spark, data_dir)["landed_files"]
    return landing.load_all_feeds(
        landed_files, output_dir or scratch_dir(spark, "feeds")
    )


def ingest_weather_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse landed weather series into daily rows per city and write date-partitioned snapshots."""
    return _ingest_feed(feeds.WEATHER, spark, data_dir, output_dir)


def ingest_search_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each search export using its own header and write date-partitioned snapshots."""
    return _ingest_feed(feeds.SEARCH, spark, data_dir, output_dir)


def ingest_bed_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse landed JSON bed records into typed rows and write date-partitioned CSV."""
    return _ingest_feed(feeds.BEDS, spark, data_dir, output_dir)


def quarantine_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine landed files with no loadable records and list them with rejection reasons."""
    landed_files = TableFolder(spark, data_dir)["landed_files"]
    output_dir = output_dir or scratch_dir(spark, "landed-quarantine")
    _, rejected = landing.quarantine_files(landed_files, output_dir)
    body_length = F.length("body").alias("body_length")
    return rejected.select(
        "file_path", "feed", "subject", "extract_date", body_length, "reason"
    )


def extract_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[str] = workbooks.DEFAULT_SHEETS,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Deduplicate workbooks and write the requested sheets to one long-format table."""
    files = TableFolder(spark, data_dir)["workbooks"]
    output_dir = output_dir or scratch_dir(spark, "extraction")
    return workbooks.extract_files(files, output_dir, sheets, layout)


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of all readable workbooks."""
    return workbooks.filled_cells(
        workbooks.scan_workbooks(_load_spreadsheets(spark, data_dir))
    )


def audit_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extraction status and any failure reason per workbook and expected sheet."""
    return workbooks.audit_sheets(unpack_workbooks(_load_spreadsheets(spark, data_dir)))


def dedup_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate workbooks by content hash and flag the file kept from each group."""
    return workbooks.find_duplicate_files(_load_spreadsheets(spark, data_dir))


def resolve_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the date and metric of each value column from the two-row sheet header."""
    return resolve_headers(TableFolder(spark, data_dir)["sheet_cells"])


def classify_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sheet's body rows as trust, empty, unidentified or national total."""
    return classify_rows(TableFolder(spark, data_dir)["sheet_cells"])


def unpivot_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets into one numeric row per trust, date and metric."""
    return unpivot_cells(TableFolder(spark, data_dir)["sheet_cells"])


def clean_bed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted rows that pass cleaning, with canonical metric names and numeric values."""
    tables = TableFolder(spark, data_dir)
    return cleaning.clean_extract(tables["bed_extract"], tables["metric_map"]).select(
        "file_name",
        "report_date",
        *cleaning.IDENTITY_COLUMNS,
        "service_name",
        "service_category",
        "metric_name",
        "metric_value",
        "reported_at",
    )


def reconcile_bed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per file: rows loaded and rows dropped by each cleaning rule."""
    tables = TableFolder(spark, data_dir)
    return cleaning.reconcile_row_counts(tables["bed_extract"], tables["metric_map"])


def summarize_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records, dates, trusts, metrics and regions for numeric rows with a trust name."""
    named_rows = TableFolder(spark, data_dir)["bed_extract"].filter(
        F.col("trust_name").isNotNull()
    )
    return cleaning.extraction_summary(
        cleaning.coerce_numeric(named_rows, "raw_value", "value")
    )


def _ingest_feed(
    feed: feeds.Feed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    landed_files = TableFolder(spark, data_dir)["landed_files"]
    return landing.load_feed(
        feed, landed_files, output_dir or scratch_dir(spark, "feeds")
    ).records


def _load_spreadsheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.filter_xlsx_files(TableFolder(spark, data_dir)["workbooks"])
