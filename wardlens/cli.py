"""The command line: jobs on folders of raw files, named queries, live tables and SQL."""

import argparse
import dataclasses
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens import catalog
from wardlens.ingest import landing, workbooks
from wardlens.ingest.sheets import STANDARD_LAYOUT
from wardlens.plans.daily_update import StoredWarehouse
from wardlens.plans.end_to_end import RunSettings, run_from_folders
from wardlens.plans.report_pack import write_report_pack
from wardlens.reports.scenarios import DEFAULT_INTERVENTIONS
from wardlens.session import build_session
from wardlens.sources.files import read_workbook_folder
from wardlens.sources.formats import read_csv, write_parquet
from wardlens.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from wardlens.sources.scratch import stage
from wardlens.sources.tables import TableFolder, publish_views
from wardlens.streaming.weather import WatchedWeather
from wardlens.thresholds import DEFAULT_THRESHOLDS
from wardlens.views.dashboard import build_unmaterialized_views
from wardlens.views.geography import build_england_region_city
from wardlens.warehouse.facts import WIDE_FACTS, build_wide_fact
from wardlens.warehouse.star import (
    compute_control_totals,
    load_csv_tables,
    load_service_sheets,
)

# Options of the run command that are passed on to the queries that take them.
_QUERY_OPTIONS = (
    "train_before",
    "max_rate",
    "interval",
    "sheets",
    "layout",
    "thresholds",
    "interventions",
)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed weather, search and bed responses into dated snapshots."""
    runs = landing.load_landing_folder(
        spark, args.landing_dir, args.output_dir, args.extract_date
    )
    return runs.orderBy(runs["extract_date"].desc(), "feed")


def watch_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the weather responses that have landed since the last run."""
    return WatchedWeather(spark, args.output_dir, args.landing_dir).watch(args.interval)


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract a folder of XLSX bed returns into one long table."""
    options = _get_provided_options(args, "sheets", "layout")
    return workbooks.extract_folder(
        spark, args.workbook_dir, args.output_dir, **options
    )


def load_sheets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema from the sheets of every service in the metric map."""
    files = read_workbook_folder(spark, args.workbook_dir)
    metric_map = read_csv(spark, args.metric_map, SCHEMAS["metric_map"])
    options = _get_provided_options(args, "sheets", "layout")
    return load_service_sheets(files, metric_map, args.output_dir, **options)


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every phase, from folders of raw files to the daily system report."""
    lookups = {
        "metric_map": read_csv(spark, args.metric_map, SCHEMAS["metric_map"]),
        "region_city": _load_region_city(spark, args),
    }
    folders = args.workbook_dir, args.landing_dir
    settings = RunSettings(
        **_get_provided_options(args, "sheets", "layout", "thresholds")
    )
    return run_from_folders(
        spark, *folders, lookups, args.output_dir, not args.restart, settings
    )


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a Parquet extract to a stored warehouse, and refresh its values and features."""
    warehouse = StoredWarehouse(spark, args.warehouse_dir)
    if args.start_from:
        warehouse.start(TableFolder(spark, args.start_from))
    warehouse.apply(spark.read.schema(SCHEMAS["bed_extract"]).parquet(args.extract))
    return warehouse.features().orderBy("report_date", "org_key", ascending=False)


def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load processed CSV tables into a typed warehouse folder."""
    write_parquet(
        _load_region_city(spark, args), f"{args.output_dir}/region_city.parquet"
    )
    tables = load_csv_tables(
        spark, args.csv_dir, args.output_dir, args.infer_types, args.database
    )
    return compute_control_totals(tables)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard views and save the six standard reports."""
    tables = TableFolder(spark, args.data_dir)
    return write_report_pack(
        tables,
        args.output_dir,
        args.database,
        **_get_provided_options(args, "thresholds"),
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    query = catalog.get_all_queries()[args.query]
    accepted = inspect.signature(query).parameters
    options = _get_provided_options(args, *_QUERY_OPTIONS)
    if unknown := options.keys() - accepted.keys():
        raise SystemExit(f"{args.query} takes no {' or '.join(sorted(unknown))}")
    if "output_dir" in accepted:
        return query(spark, args.data_dir, args.output_dir, **options)
    result = query(spark, args.data_dir, **options)
    if args.output_dir:
        result = write_parquet(result, f"{args.output_dir}/{args.query}.parquet")
    return result


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on a warehouse folder's tables, wide facts and views."""
    tables = TableFolder(spark, args.data_dir)
    publish_views({name: tables[name] for name in (*WAREHOUSE_TABLES, "region_city")})
    publish_views(
        {fact.name: build_wide_fact(tables["fact_daily"], fact) for fact in WIDE_FACTS}
    )
    publish_views(
        build_unmaterialized_views(tables, **_get_provided_options(args, "thresholds"))
    )
    return spark.sql(args.statement)


def _get_provided_options(args: Namespace, *names: str) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _make_overrides_parser(defaults: object) -> Callable[[str], object]:
    """An argument type that reads "name=value,name=value" as changes to a dataclass."""

    def settings(text: str) -> object:
        known = dataclasses.asdict(defaults)
        changes = dict(p.split("=") for p in text.split(","))
        if changes.keys() - known.keys():
            raise argparse.ArgumentTypeError(f"the names are {', '.join(known)}")
        return dataclasses.replace(
            defaults, **{n: type(known[n])(v) for n, v in changes.items()}
        )

    return settings


def _load_region_city(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.region_city is None:
        return build_england_region_city(spark)
    # Staged, because the map may come from the very warehouse that is about to be rewritten.
    return stage(spark.read.parquet(args.region_city), "region-city")


def format_query_listing() -> str:
    """Every named query with its purpose, by package."""
    lines = []
    for package in catalog.PACKAGES:
        lines.append(package)
        for name, query in catalog.get_package_queries(package).items():
            lines.append(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Hospital bed-capacity analytics"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def command(job, *arguments: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        options.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for argument in arguments:
            options.add_argument(argument)
        return options

    interval = {
        "help": "keep following the stream at this interval, such as '1 minute'"
    }
    database = {"help": "publish to this database of the shared catalog"}
    region_city = {
        "help": "Parquet map of regions to weather cities; England's by default"
    }
    metric_map = {"required": True, "help": "CSV of sheet labels and metrics"}

    def add_sheet_options(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--sheets", nargs="+", help="the tabs to read, instead of the usual"
        )
        options.add_argument(
            "--layout",
            type=_make_overrides_parser(STANDARD_LAYOUT),
            help="such as date_row=3,label_row=4",
        )

    def add_thresholds(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--thresholds",
            type=_make_overrides_parser(DEFAULT_THRESHOLDS),
            help="such as high_pressure=0.9,cold_day=2",
        )

    options = command(ingest, "landing_dir", "output_dir")
    options.add_argument(
        "--extract-date", type=date.fromisoformat, help="load only this run"
    )

    command(watch_weather, "landing_dir", "output_dir").add_argument(
        "--interval", **interval
    )
    add_sheet_options(command(extract, "workbook_dir", "output_dir"))

    options = command(load_sheets, "workbook_dir", "output_dir")
    options.add_argument("--metric-map", **metric_map)
    add_sheet_options(options)

    options = command(build, "workbook_dir", "landing_dir", "output_dir")
    options.add_argument("--metric-map", **metric_map)
    options.add_argument("--region-city", **region_city)
    options.add_argument(
        "--restart", action="store_true", help="don't resume a stopped run"
    )
    add_sheet_options(options)
    add_thresholds(options)

    options = command(update, "warehouse_dir", "extract")
    options.add_argument(
        "--start-from", help="the folder of tables to store, on the first run"
    )

    options = command(load_csv, "csv_dir", "output_dir")
    options.add_argument(
        "--infer-types", action="store_true", help="ignore the declared schemas"
    )
    options.add_argument("--region-city", **region_city)
    options.add_argument("--database", **database)

    options = command(publish, "data_dir", "output_dir")
    options.add_argument("--database", **database)
    add_thresholds(options)

    options = command(run)
    options.add_argument("query", choices=catalog.get_all_queries(), metavar="query")
    options.add_argument("data_dir")
    options.add_argument("output_dir", nargs="?", help="where to keep the output")
    options.add_argument(
        "--train-before", type=date.fromisoformat, help="for week-ahead forecasts"
    )
    options.add_argument(
        "--max-rate", type=float, help="the highest rate those take at its word"
    )
    options.add_argument("--interval", **interval)
    options.add_argument(
        "--interventions",
        type=_make_overrides_parser(DEFAULT_INTERVENTIONS),
        help="such as surge_share=0.2",
    )
    add_sheet_options(options)
    add_thresholds(options)

    add_thresholds(command(sql, "data_dir", "statement"))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(arguments)
    if args.job is None:
        print(format_query_listing())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args).show(
        args.show, truncate=40
    )
