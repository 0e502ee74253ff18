"""Entry points for running the streaming queries on a directory of input tables.

Each function processes all available input and returns the resulting table. Rerunning it with the
same ``output_dir`` resumes from the checkpoint and processes only new files.
With a trigger ``interval``, such as "1 minute", the query runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.scratch import scratch_dir
from wardlens.sources.tables import TableFolder
from wardlens.streaming.occupancy import (
    ColdPressureAlerts,
    RegionalPressure,
    TrafficLights,
)
from wardlens.streaming.reports import ArrivalMonitor, EnrichedReports, LatestReadings
from wardlens.streaming.weather import LandedWeather


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest reading per date, trust and metric as reports and corrections arrive."""
    sink = LatestReadings(spark, output_dir or scratch_dir(spark, "latest-readings"))
    return sink.follow(TableFolder(spark, data_dir).stream("fact_daily"), interval)


def stream_enriched_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate reports and enrich them with trust name, temperature and flu search interest."""
    tables = TableFolder(spark, data_dir)
    sink = EnrichedReports(
        spark, output_dir or scratch_dir(spark, "enriched-reports"), tables
    )
    return sink.follow(tables.stream("fact_daily"), interval)


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track hourly volume, null values and late rows in the report feed."""
    sink = ArrivalMonitor(spark, output_dir or scratch_dir(spark, "arrivals"))
    return sink.follow(TableFolder(spark, data_dir).stream("fact_daily"), interval)


def stream_regional_pressure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the regional dashboard, recomputing past days for late and corrected reports."""
    tables = TableFolder(spark, data_dir)
    sink = RegionalPressure(
        spark, output_dir or scratch_dir(spark, "regions"), tables["dim_org"]
    )
    return sink.follow(tables.stream("fact_daily"), interval)


def stream_trust_traffic_lights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each trust's traffic light status and seven-day average occupancy."""
    tables = TableFolder(spark, data_dir)
    sink = TrafficLights(
        spark, output_dir or scratch_dir(spark, "lights"), tables["dim_org"]
    )
    return sink.follow(tables.stream("fact_daily"), interval)


def stream_cold_pressure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain active alerts for trusts above 92% occupancy on days below 5 degrees Celsius."""
    tables = TableFolder(spark, data_dir)
    sink = ColdPressureAlerts(
        spark, output_dir or scratch_dir(spark, "cold-alerts"), tables
    )
    feeds = sink.both_feeds(tables.stream("fact_daily"), tables.stream("weather"))
    return sink.follow(feeds, interval)


def stream_landed_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each landed weather response exactly once and maintain an ingestion summary."""
    sink = LandedWeather(spark, output_dir or scratch_dir(spark, "landed-weather"))
    return sink.follow(TableFolder(spark, data_dir).stream("landed_files"), interval)
