"""The six standard reports, built from a single snapshot of the capacity view."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.reshape import union_by_name
from wardlens.reports import regions, signals, system, trusts
from wardlens.session import run_concurrently
from wardlens.sources.formats import write_parquet
from wardlens.sources.tables import Tables
from wardlens.thresholds import DEFAULT_THRESHOLDS, Thresholds
from wardlens.views import dashboard

# Maps each report to the column summed for its control total.
CONTROL_COLUMNS = {
    "daily_system_pressure": "system_occupied_beds",
    "weekly_region_ranking": "total_high_pressure_days",
    "trust_vs_region": "trust_occupancy",
    "early_warning_signals": "total_flu_patients",
    "temperature_impact": "observation_count",
    "week_over_week": "total_weekly_occupied",
}


def write_report_pack(
    tables: Tables,
    output_dir: str,
    database: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the views, overwrite each report's folder, and return the saved ``manifest``.

    The facts are scanned once. The manifest lists each report's row count and control total, both
    computed from the written files.
    """
    spark = tables["fact_daily"].sparkSession
    trust_days, region_days = dashboard.materialize_source_tables(
        tables, output_dir, thresholds
    )
    dashboard.publish(spark, output_dir, database)
    has_many_regions = regions.has_many_regions(tables["dim_org"])
    reports = {
        "daily_system_pressure": system.daily_overview(trust_days),
        "weekly_region_ranking": regions.weekly_ranking(region_days, has_many_regions),
        "trust_vs_region": trusts.compare_to_region(trust_days),
        "early_warning_signals": signals.early_warnings(region_days),
        "temperature_impact": signals.demand_by_temperature(region_days),
        "week_over_week": system.weekly_change(region_days),
    }

    def write_report(name: str) -> DataFrame:
        return write_parquet(reports[name], f"{output_dir}/{name}.parquet").agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.sum(CONTROL_COLUMNS[name]).cast("double").alias("control_total"),
        )

    manifest_entries = run_concurrently(
        spark, [partial(write_report, name) for name in reports]
    )
    return write_parquet(
        union_by_name(manifest_entries), f"{output_dir}/manifest.parquet"
    )
