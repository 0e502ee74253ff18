"""End-to-end pipeline from spreadsheets and landed feeds to the daily system report."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest import cleaning, landing, workbooks
from wardlens.ingest.feeds import SEARCH, WEATHER, Feed
from wardlens.ingest.sheets import STANDARD_LAYOUT, SheetLayout
from wardlens.plans.phases import run_phases
from wardlens.quality.audit import run_audit
from wardlens.reports.system import daily_overview
from wardlens.session import run_concurrently
from wardlens.sources.files import read_landing_folder, read_workbook_folder
from wardlens.sources.formats import write_parquet, write_table
from wardlens.sources.tables import TableFolder, Tables
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views import dashboard
from wardlens.warehouse.star import write_star_schema

REPORT = "daily_system_pressure"


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings: the sheets to extract, their layout, and the view thresholds."""

    sheets: Sequence[str] = workbooks.DEFAULT_SHEETS
    layout: SheetLayout = STANDARD_LAYOUT
    thresholds: Thresholds = DEFAULT_THRESHOLDS


DEFAULT_RUN_SETTINGS = RunSettings()


class EndToEndRun:
    """Pipeline of extract, structure, check, views and report phases, saved under ``output_dir``.

    ``inputs`` must contain the tables ``workbooks``, ``landed_files``, ``metric_map`` and
    ``region_city``. The resulting ``warehouse`` table folder supports every view, report and
    check.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Tables,
        output_dir: str,
        settings: RunSettings = DEFAULT_RUN_SETTINGS,
    ):
        self._spark = spark
        self._inputs = inputs
        self._output_dir = output_dir
        self._settings = settings

    def run(self, resume: bool = True) -> DataFrame:
        """Run all phases, or resume an interrupted run, and return the report."""
        phases = {
            "extract": self.extract,
            "structure": self.structure,
            "check": self.check,
            "views": self.build_views,
            "report": self.report,
        }
        run_phases(self._spark, self._output_dir, phases, resume)
        return self._saved("reports", REPORT).orderBy(F.desc("report_date"))

    def extract(self) -> None:
        """Extract the spreadsheets, and load the weather and search responses as snapshots."""
        files = self._inputs["workbooks"]
        folder = self._folder("extract")
        sheets = self._settings.sheets
        layout = self._settings.layout
        run_concurrently(
            self._spark,
            [
                lambda: workbooks.extract_files(files, folder, sheets, layout),
                lambda: self._load_context(WEATHER, "weather"),
                lambda: self._load_context(SEARCH, "trends"),
            ],
        )

    def structure(self) -> None:
        """Build the star schema from the extracted trust rows, which have no arrival timestamp."""
        trust_rows = cleaning.keep_trust_rows(self._saved("extract", "extracted"))
        readings = cleaning.standardize_metric_names(
            trust_rows, self._inputs["metric_map"]
        )
        readings = readings.withColumns(
            {
                "metric_value": F.col("value"),
                "reported_at": F.lit(None).cast("timestamp_ntz"),
            }
        )
        write_star_schema(readings, self._folder("warehouse"))
        for lookup in ("metric_map", "region_city"):
            write_parquet(
                self._inputs[lookup], self._folder(f"warehouse/{lookup}.parquet")
            )

    def check(self) -> None:
        """Run the key, null and capacity checks and write the results."""
        run_audit(self._warehouse(), self._folder("quality"))

    def build_views(self) -> None:
        """Materialize the source tables for the views."""
        dashboard.materialize_source_tables(
            self._warehouse(), self._folder("views"), self._settings.thresholds
        )

    def report(self) -> None:
        """Publish the views in this session, and write the daily system report."""
        views = dashboard.publish(self._spark, self._folder("views"))
        write_table(
            daily_overview(views[dashboard.CAPACITY_TABLE]),
            self._folder("reports"),
            REPORT,
        )

    def _load_context(self, feed: Feed, table: str) -> None:
        """Snapshot every download. Each includes the history, so only the latest is current."""
        landed_files = self._inputs["landed_files"]
        latest_extract_date = landed_files.agg(F.max("extract_date")).scalar()
        snapshots = landing.load_feed(feed, landed_files, self._folder("feeds")).records
        latest_snapshot = snapshots.filter(F.col("extract_date") == latest_extract_date)
        path = self._folder(f"warehouse/{table}.parquet")
        write_parquet(latest_snapshot.drop("file_path", "extract_date"), path)

    def _warehouse(self) -> Tables:
        return TableFolder(self._spark, self._folder("warehouse"))

    def _saved(self, folder: str, name: str) -> DataFrame:
        return self._spark.read.parquet(self._folder(f"{folder}/{name}.parquet"))

    def _folder(self, name: str) -> str:
        return f"{self._output_dir}/{name}"


def run_from_folders(
    spark: SparkSession,
    workbook_dir: str,
    landing_dir: str,
    lookups: Tables,
    output_dir: str,
    resume: bool = True,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Run every phase on folders of raw files, given ``metric_map`` and ``region_city``."""
    raw_files = {
        "workbooks": read_workbook_folder(spark, workbook_dir),
        "landed_files": read_landing_folder(spark, landing_dir),
    }
    return EndToEndRun(spark, ChainMap(raw_files, lookups), output_dir, settings).run(
        resume
    )
