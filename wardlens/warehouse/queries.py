"""Warehouse jobs over a folder of tables. Without ``output_dir``, they write to scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.ingest import cleaning
from wardlens.ingest.sheets import STANDARD_LAYOUT, SheetLayout
from wardlens.sources.scratch import scratch_dir, stage
from wardlens.sources.stored import WholeTable
from wardlens.sources.tables import TableFolder
from wardlens.warehouse import dimensions, facts, identity, merges, search_history, star


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the extract, write three dimensions and four facts, and return the labelled facts."""
    readings = _load_clean_readings(spark, data_dir)
    star_tables = star.write_star_schema(
        readings, output_dir or scratch_dir(spark, "star")
    )
    return star.get_labelled_facts(star_tables)


def load_all_service_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[str] | None = None,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Build the star schema from the workbook sheets for every service in the metric map."""
    tables = TableFolder(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "star")
    files = tables["workbooks"]
    metric_map = tables["metric_map"]
    return star.load_service_sheets(files, metric_map, output_dir, sheets, layout)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates in the extract."""
    return dimensions.build_date_dimension(TableFolder(spark, data_dir)["bed_extract"])


def build_dim_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned extract's organisation dimension, with deterministic surrogate keys."""
    return dimensions.build_organisation_dimension(
        _load_clean_readings(spark, data_dir)
    )


def build_dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned extract's service dimension, with deterministic surrogate keys."""
    return dimensions.build_service_dimension(_load_clean_readings(spark, data_dir))


def build_fact_ga_beds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide fact table for general and acute beds, including their occupancy rate."""
    return _build_and_write_wide_fact(facts.GA_BEDS, spark, data_dir, output_dir)


def build_fact_cc_adult(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide fact table for open and occupied adult critical care beds."""
    return _build_and_write_wide_fact(facts.CC_ADULT, spark, data_dir, output_dir)


def build_fact_flu_beds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide fact table for flu patients in general and critical care beds."""
    return _build_and_write_wide_fact(facts.FLU_BEDS, spark, data_dir, output_dir)


def extend_dim_org(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the extract's new and renamed trusts to the dimension, preserving existing keys."""
    target_table = WholeTable(
        spark, output_dir or scratch_dir(spark, "star"), "dim_org"
    )
    tables = TableFolder(spark, data_dir)
    trust_rows = cleaning.keep_trust_rows(cleaning.trim_identity(tables["bed_extract"]))
    # Stage the result, because the write may overwrite the dimension's own source files.
    extended = stage(
        dimensions.extend_organisation_dimension(tables["dim_org"], trust_rows),
        "dim-org",
    )
    target_table.replace(extended.drop("is_new", "previous_key"))
    return extended


def merge_bed_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extract into the warehouse's current values without overwriting newer data."""
    current_values = merges.CurrentBedValues(
        spark, output_dir or scratch_dir(spark, "bed-values")
    )
    current_values.add_warehouse(TableFolder(spark, data_dir)["fact_daily"])
    current_values.add_revisions(_load_clean_readings(spark, data_dir))
    return current_values.read()


def merge_weather_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert overlapping weather downloads into the history, leaving one row per city-day."""
    tables = TableFolder(spark, data_dir)
    history = merges.WeatherHistory(
        spark, output_dir or scratch_dir(spark, "weather-history")
    )
    history.add_warehouse(tables["weather"])
    history.add_downloads(tables["landed_files"])
    return history.read()


def stitch_search_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine overlapping search downloads into a weekly history, rescaled to the latest one."""
    tables = TableFolder(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "searches")
    return search_history.write_search_history(
        tables["trends"], tables["landed_files"], output_dir
    )


def compute_warehouse_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and sums per organisation, for comparison before and after a load."""
    return star.compute_control_totals(TableFolder(spark, data_dir))


def trust_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link renamed and recoded trusts into identity groups through shared codes and names."""
    return identity.find_identity_groups(TableFolder(spark, data_dir)["dim_org"])


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return cleaning.clean_extract(tables["bed_extract"], tables["metric_map"])


def _build_and_write_wide_fact(
    fact: facts.WideFact, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    fact_daily = TableFolder(spark, data_dir)["fact_daily"]
    return star.write_wide_fact(
        fact_daily, fact, output_dir or scratch_dir(spark, "star")
    )
