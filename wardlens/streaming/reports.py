"""Live report tables: latest readings, enriched reports and arrival metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import delay_days, is_among
from wardlens.operators.reshape import keep_max_per_key, union_by_name
from wardlens.sizing import fits_broadcast
from wardlens.sources.formats import open_partitions
from wardlens.sources.scratch import briefly_staged, scratch_scope, stage
from wardlens.sources.stored import ClusteredTable
from wardlens.sources.tables import Tables
from wardlens.streaming.live import LiveTable, distinct_dates, month_starts
from wardlens.thresholds import ON_TIME_DAYS
from wardlens.views.context import (
    daily_city_weather,
    enrich_with_city_weather,
    trust_cities,
)
from wardlens.views.search import with_flu_interest


class LatestReadings(LiveTable):
    """The latest report per date, trust and metric, with ties broken by the larger value."""

    KEY = ("report_date", "trust_code", "metric_name")
    SCHEMA = """
        report_date date, trust_code string, metric_name string, metric_value double,
        reported_at timestamp_ntz, first_reported_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{folder}/latest_readings"
        self._readings = ClusteredTable(
            spark,
            path,
            self.SCHEMA,
            "report_date",
            cluster_by="trust_code",
            label="metric_name",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_seen = F.col("reported_at").alias("first_reported_at")
        return stream.select(*self.KEY, "metric_value", "reported_at", first_seen)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        order_by = ["reported_at", "metric_value"]
        first_seen = F.min("first_reported_at").alias("first_reported_at")
        self._readings.merge(
            batch, lambda df: keep_max_per_key(df, self.KEY, order_by, first_seen)
        )

    def read(self) -> DataFrame:
        return self._readings.read()


class EnrichedReports(LiveTable):
    """Deduplicated reports, enriched with trust name, local temperature and flu search interest.

    Lookup tables are read as of job start. The output is append-only, so rows are never updated.
    """

    REPORT = (
        "report_date",
        "org_key",
        "trust_code",
        "metric_name",
        "metric_value",
        "reported_at",
    )
    SENDING = ("report_date", "trust_code", "reported_at")
    OPEN_MONTHS = 24
    SCHEMA = """
        report_date date, org_key bigint, trust_code string, metric_name string,
        metric_value double, reported_at timestamp_ntz, trust_name string, region_name string,
        temp_mean double, trend_cold_flu int, report_month date, batch_id bigint
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Tables):
        super().__init__(spark, folder)
        self._appended = self.table("enriched_reports", self.SCHEMA, "report_month")
        self._trusts = stage(trust_cities(tables).drop("trust_code"), "trust-cities")
        self._temperatures = stage(
            daily_city_weather(tables["weather"]).drop("rain_sum"), "temperatures"
        )
        self._trends = tables["trends"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.REPORT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            submissions = stage(batch.select(*self.SENDING).distinct(), "sendings")
            dates = distinct_dates(submissions, "report_date")
            new_reports = self._not_yet_appended(
                batch, self._appended_before(batch_id, dates, submissions)
            )
            enriched = with_flu_interest(new_reports, self._trends, "trend_cold_flu")
            with open_partitions(enriched.sparkSession, self.OPEN_MONTHS):
                self.append_once("enriched_reports", enriched, "report_month", batch_id)

    def _appended_before(
        self, batch_id: int, dates: list[date], submissions: DataFrame
    ) -> DataFrame:
        """Read only rows the batch could duplicate, so a late row doesn't shuffle its whole day."""
        min_ts, max_ts = (
            submissions.agg(fn("reported_at")).scalar() for fn in (F.min, F.max)
        )
        existing = self._appended.read(month_starts(dates)).filter(
            is_among("report_date", dates)
            & F.col("reported_at").between(min_ts, max_ts)
            & (F.col("batch_id") < batch_id)
        )
        if fits_broadcast(submissions):
            return existing.join(
                F.broadcast(submissions), list(self.SENDING), "left_semi"
            )
        return existing

    def _not_yet_appended(self, batch: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the batch's new reports, enriched. Deduplication and joins share one shuffle."""
        combined = union_by_name([batch, existing.select(*self.REPORT, "batch_id")])
        lookups = self._trusts, self._temperatures
        enriched = enrich_with_city_weather(
            combined, *lookups, together=self.SENDING, thin_out=self._drop_repeats
        )
        return enriched.withColumn("report_month", F.trunc("report_date", "month"))

    @staticmethod
    def _drop_repeats(reports: DataFrame) -> DataFrame:
        """Deduplicate within the batch and against earlier batches, using a single sort."""
        window = Window.partitionBy(*reports.drop("batch_id").columns).orderBy(
            F.desc("batch_id")
        )
        return (
            reports.withColumn("copy", F.row_number().over(window))
            .filter((F.col("copy") == 1) & F.isnull("batch_id"))
            .drop("copy", "batch_id")
        )

    def read(self) -> DataFrame:
        return self._appended.read().drop("report_month", "batch_id")


class ArrivalMonitor(LiveTable):
    """Volume, null values, negative values and lateness per arrival hour and region."""

    COUNTS = ("rows_received", "null_values", "negative_values", "late_rows")
    SCHEMA = """
        hour_start timestamp_ntz, region_name string, rows_received bigint, null_values bigint,
        negative_values bigint, late_rows bigint, max_delay_days int, arrival_week date
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = self.table("arrivals", self.SCHEMA, "arrival_week")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "reported_at", "report_date", "region_name", "metric_value"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hourly_window = F.window("reported_at", "1 hour")
        delay = delay_days(F.col("window.start"), "report_date")
        hourly_stats = (
            batch.groupBy(hourly_window, "region_name", "report_date")
            .agg(
                F.count("*").alias("rows_received"),
                F.count_if(F.col("metric_value").isNull()).alias("null_values"),
                F.count_if(F.col("metric_value") < 0).alias("negative_values"),
            )
            .withColumns(
                {
                    "hour_start": F.col("window.start"),
                    "late_rows": F.when(
                        delay > ON_TIME_DAYS, F.col("rows_received")
                    ).otherwise(0),
                    "max_delay_days": delay,
                    "arrival_week": F.trunc(F.col("window.start").cast("date"), "week"),
                }
            )
        )
        with briefly_staged(hourly_stats, "hours") as changes:
            self._hours.merge(changes, self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read().drop("arrival_week")

    def _add_up(self, hourly_stats: DataFrame) -> DataFrame:
        return hourly_stats.groupBy("arrival_week", "hour_start", "region_name").agg(
            *[F.sum(name).alias(name) for name in self.COUNTS],
            F.max("max_delay_days").alias("max_delay_days"),
        )
