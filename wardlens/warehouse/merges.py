"""Tables with one current row per key, into which revised values and downloads are upserted.

Every row stores its version columns, and a merge always keeps the highest version per key.
Merges are therefore idempotent and independent of file order.

``outcome`` describes a row relative to the warehouse data that seeded the table: 'kept' if it is
unchanged, 'updated' if an incoming row replaced it, or 'inserted' if its key is new.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest.feeds import WEATHER
from wardlens.operators.reshape import keep_max_per_key
from wardlens.sources.files import repartition_files
from wardlens.sources.formats import write_csv
from wardlens.sources.schemas import WEATHER_MEASURE_FIELDS, WEATHER_MEASURES
from wardlens.sources.scratch import briefly_staged, stage
from wardlens.sources.stored import ClusteredTable, StoredTable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class CurrentBedValues:
    """The current value for each date, trust and metric, partitioned by day.

    The latest report takes precedence, even if its value is null. Ties are broken by the larger
    value, then in favour of the warehouse row.
    """

    KEY = ("report_date", "trust_code", "metric_name")
    SCHEMA = """
        report_date date, trust_code string, metric_name string, metric_value double,
        updated_at timestamp_ntz, outcome string
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        path = f"{output_dir}/current_values"
        self._table = ClusteredTable(
            spark,
            path,
            self.SCHEMA,
            "report_date",
            cluster_by="trust_code",
            label="metric_name",
        )

    def add_warehouse(self, fact_daily: DataFrame) -> None:
        """Seed the table from the warehouse's reports, unless it is already initialised."""
        self._table.seed(self._versions(fact_daily, KEPT), self._settle)

    def add_revisions(self, readings: DataFrame) -> None:
        """Upsert cleaned extract rows, rewriting only the affected day partitions."""
        reports = readings.select(*self.KEY, "metric_value", "reported_at")
        with briefly_staged(reports, "values") as incoming:
            self._table.merge(self._versions(incoming, INSERTED), self._settle)

    def read(self) -> DataFrame:
        """Return the current values."""
        return self._table.read()

    @staticmethod
    def _versions(reports: DataFrame, outcome: str) -> DataFrame:
        return reports.withColumns(
            {"updated_at": F.col("reported_at"), "outcome": F.lit(outcome)}
        )

    def _settle(self, versions: DataFrame) -> DataFrame:
        return _settle(versions, self.KEY, ["updated_at", "metric_value"])


class WeatherHistory:
    """Weather history with one row per city and day, partitioned by month.

    All measures, including nulls, come from the latest download. Ties are broken by the greater
    file path.
    """

    KEY = ("obs_month", "city", "obs_date")
    SCHEMA = f"""
        city string, obs_date date, {WEATHER_MEASURE_FIELDS}, extract_date date, outcome string,
        file_path string, obs_month date
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._table = StoredTable(
            spark, f"{output_dir}/weather_history", self.SCHEMA, "obs_month"
        )

    def add_warehouse(self, weather: DataFrame) -> None:
        """Seed the table once from the warehouse's weather, averaging duplicate city-days."""
        daily_weather = weather.groupBy("city", "obs_date").agg(
            *[F.avg(measure).alias(measure) for measure in WEATHER_MEASURES],
            F.lit(None).cast("date").alias("extract_date"),
            F.lit(None).cast("string").alias("file_path"),
        )
        self._table.seed(self._versions(daily_weather, KEPT), self._settle)

    def add_downloads(self, landed_files: DataFrame) -> None:
        """Upsert landed weather responses, and list invalid files in ``skipped_files.csv``."""
        inspected = stage(
            WEATHER.inspect(repartition_files(landed_files)).drop("body"), "weather"
        )
        file_statuses = inspected.select(
            "file_path", "subject", "extract_date", "reason"
        )
        write_csv(
            file_statuses.filter(F.isnotnull("reason")),
            f"{self._folder}/skipped_files.csv",
        )
        self._table.merge(
            self._versions(WEATHER.expand(inspected), INSERTED), self._settle
        )

    def read(self) -> DataFrame:
        """Return the current weather record for each city and day."""
        return self._table.read().drop("file_path", "obs_month")

    @staticmethod
    def _versions(df: DataFrame, outcome: str) -> DataFrame:
        return df.withColumns(
            {"obs_month": F.trunc("obs_date", "mm"), "outcome": F.lit(outcome)}
        )

    def _settle(self, versions: DataFrame) -> DataFrame:
        return _settle(
            versions, self.KEY, ["extract_date", "file_path", *WEATHER_MEASURES]
        )


def _settle(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    is_warehouse_row = (F.col("outcome") == KEPT).alias("warehouse_wins")
    warehouse_has_key = F.bool_or(F.col("outcome") != INSERTED).alias(
        "warehouse_has_key"
    )
    outcome = (
        F.when(F.col("warehouse_wins"), KEPT)
        .when(F.col("warehouse_has_key"), UPDATED)
        .otherwise(INSERTED)
    )
    latest = keep_max_per_key(
        df, key_columns, [*version_columns, is_warehouse_row], warehouse_has_key
    )
    return latest.withColumn("outcome", outcome)
