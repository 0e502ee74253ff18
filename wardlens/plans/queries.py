"""Multi-phase jobs over a folder of tables. Without ``output_dir``, they write to scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.ingest.sheets import STANDARD_LAYOUT, SheetLayout
from wardlens.ingest.workbooks import DEFAULT_SHEETS
from wardlens.plans.daily_update import StoredWarehouse
from wardlens.plans.end_to_end import EndToEndRun, RunSettings
from wardlens.plans.report_pack import write_report_pack
from wardlens.sources.scratch import scratch_dir
from wardlens.sources.tables import TableFolder
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds


def raw_files_to_system_pressure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[str] = DEFAULT_SHEETS,
    layout: SheetLayout = STANDARD_LAYOUT,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run every phase, from spreadsheets and landed feeds to the daily system report."""
    output_dir = output_dir or scratch_dir(spark, "end-to-end")
    settings = RunSettings(sheets, layout, thresholds)
    return EndToEndRun(spark, TableFolder(spark, data_dir), output_dir, settings).run()


def update_warehouse_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the extract to the stored warehouse, and return its refreshed capacity features.

    The first run copies the source warehouse to ``output_dir``. Later runs read only the extract.
    """
    tables = TableFolder(spark, data_dir)
    warehouse = StoredWarehouse(spark, output_dir or scratch_dir(spark, "warehouse"))
    warehouse.start(tables)
    warehouse.apply(tables["bed_extract"])
    return warehouse.features()


def publish_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the six standard reports from one capacity view snapshot, and return the manifest."""
    output_dir = output_dir or scratch_dir(spark, "report-pack")
    return write_report_pack(
        TableFolder(spark, data_dir), output_dir, thresholds=thresholds
    )
