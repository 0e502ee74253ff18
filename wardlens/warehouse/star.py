"""Write the full star schema, or load an existing one from CSV."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest import workbooks
from wardlens.ingest.cleaning import IDENTITY_COLUMNS, clean_extract
from wardlens.ingest.sheets import STANDARD_LAYOUT, SheetLayout, label_cells
from wardlens.operators.joins import WEIGHT, join_lookup
from wardlens.session import run_concurrently
from wardlens.sources.formats import (
    read_csv,
    read_external_csv,
    write_csv,
    write_parquet,
    write_table,
)
from wardlens.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from wardlens.sources.scratch import stage
from wardlens.sources.tables import TableFolder, Tables, publish_stored
from wardlens.warehouse import dimensions, facts


def write_star_schema(
    readings: DataFrame, output_dir: str, *lineage_columns: str
) -> TableFolder:
    """Write three dimensions and four facts from cleaned readings, each as Parquet and CSV.

    The readings are scanned twice: once for the members of all dimensions, and once for the long
    fact table. Everything else is derived from materialised tables, so keys stay consistent even if
    tasks are retried. Existing output is overwritten. The long fact table also retains
    ``lineage_columns``.
    """
    spark = readings.sparkSession
    natural_keys = [["report_date"], IDENTITY_COLUMNS, dimensions.SERVICE_COLUMNS]
    members = readings.groupingSets(natural_keys, *chain(*natural_keys))
    members = stage(members.agg(F.count("*").alias(WEIGHT)), "members")
    dates, trusts, services = (members.dropna(subset=key[0]) for key in natural_keys)

    dim_org, dim_service, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                dimensions.build_organisation_dimension(trusts), output_dir, "dim_org"
            ),
            lambda: write_table(
                dimensions.build_service_dimension(services), output_dir, "dim_service"
            ),
            lambda: write_table(
                dimensions.build_date_dimension(dates), output_dir, "dim_date"
            ),
        ],
    )
    keyed = dimensions.with_surrogate_key(
        readings, dim_org, "org_key", skewed_like=trusts
    )
    keyed = dimensions.with_surrogate_key(
        keyed, dim_service, "service_key", skewed_like=services
    )
    fact_daily = write_parquet(
        facts.build_long_fact(keyed, *lineage_columns),
        f"{output_dir}/fact_daily.parquet",
    )

    writes = [partial(write_csv, fact_daily, f"{output_dir}/fact_daily.csv")]
    writes += [
        partial(write_wide_fact, fact_daily, fact, output_dir)
        for fact in facts.WIDE_FACTS
    ]
    run_concurrently(spark, writes)
    return TableFolder(spark, output_dir)


def load_service_sheets(
    files: DataFrame,
    metric_map: DataFrame,
    output_dir: str,
    sheets: Sequence[str] | None = None,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Build the star schema directly from workbooks, and return its labelled long fact table.

    Unless ``sheets`` is specified, every sheet is read and the metric map determines what is
    loaded, so adding a service only requires new rows in the map. Identical files are deduplicated,
    and non-numeric cells are loaded as null. ``skipped_sheets.csv`` lists the sheets that produced
    no values.
    """
    scanned = workbooks.scan_workbooks(
        workbooks.deduplicate_files(workbooks.filter_xlsx_files(files)), sheets
    )
    cells = workbooks.filled_cells(scanned).withColumnRenamed("file_path", "file_name")
    extract = label_cells(cells, layout).withColumn(
        "published_at", F.lit(None).cast("timestamp_ntz")
    )
    readings = clean_extract(extract, metric_map).withColumnRenamed(
        "file_name", "file_path"
    )
    readings = stage(readings, "readings")

    write_csv(
        workbooks.find_unused_sheets(scanned, readings),
        f"{output_dir}/skipped_sheets.csv",
    )
    star_tables = write_star_schema(readings, output_dir, "file_path")
    return get_labelled_facts(
        star_tables.as_stored(["fact_daily", "dim_org", "dim_service"]), "file_path"
    )


def write_wide_fact(
    fact_daily: DataFrame, fact: facts.WideFact, output_dir: str
) -> DataFrame:
    """Write one wide fact table as Parquet and CSV, and return the written table."""
    return write_table(facts.build_wide_fact(fact_daily, fact), output_dir, fact.name)


def get_labelled_facts(tables: Tables, *lineage_columns: str) -> DataFrame:
    """Join the long fact table to its dimensions to add the trust name and service attributes."""
    fact_daily = tables["fact_daily"]
    joined = join_lookup(
        fact_daily, tables["dim_org"].select("org_key", "trust_name"), ["org_key"]
    )
    return join_lookup(
        joined, tables["dim_service"], ["service_key"], skewed_like=fact_daily
    ).select(
        *lineage_columns,
        "report_date",
        "date_key",
        "org_key",
        "service_key",
        "trust_code",
        "trust_name",
        "region_name",
        *dimensions.SERVICE_COLUMNS,
        "metric_name",
        "metric_value",
    )


def load_csv_tables(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    infer_types: bool = False,
    database: str | None = None,
) -> Tables:
    """Load the warehouse's ``<name>.csv`` into typed Parquet tables that SQL can query by name.

    The declared schemas are used unless ``infer_types`` is set. Reloading overwrites the tables.
    """

    def load_table(name: str) -> DataFrame:
        source = f"{csv_dir}/{name}.csv"
        target = f"{output_dir}/{name}.parquet"
        if infer_types:
            write_parquet(read_csv(spark, source), target)
        else:
            write_parquet(read_external_csv(spark, source, SCHEMAS[name]), target)
        return publish_stored(spark, name, target, database=database)

    tables = run_concurrently(
        spark, [partial(load_table, name) for name in WAREHOUSE_TABLES]
    )
    return dict(zip(WAREHOUSE_TABLES, tables))


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute counts, sums and date bounds per organisation key for source reconciliation."""
    totals = (
        tables["fact_daily"]
        .groupBy("org_key")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull("metric_value")).alias("null_values"),
            F.sum("metric_value").alias("value_sum"),
            F.min("report_date").alias("first_date"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )
    return tables["dim_org"].join(totals, "org_key", "right")
