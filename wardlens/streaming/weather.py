"""Incremental ingestion of landed weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.ingest.feeds import EMPTY_SERIES_REASON, FILE_COLUMNS, WEATHER
from wardlens.operators.reshape import union_by_name
from wardlens.session import run_concurrently
from wardlens.sources import filesystem
from wardlens.sources.files import parse_landing_paths, repartition_files
from wardlens.sources.formats import write_parquet
from wardlens.sources.scratch import briefly_staged
from wardlens.sources.walk import LISTING_SCHEMA, list_files, read_listed
from wardlens.streaming.live import LiveTable

INVALID_PATH_MESSAGE = "The path names no run and city"


class LandedWeather(LiveTable):
    """An ingestion summary of the weather files per city and extract date.

    Each file is ingested exactly once. Daily observations are written to ``days`` and invalid
    files to ``quarantine``. Both tables are partitioned by ``extract_date``.
    """

    SUMS = ("files", "rejected_files", "days_loaded", "temp_total", "temp_readings")
    SCHEMA = """
        city string, extract_date date, files bigint, rejected_files bigint, days_loaded bigint,
        first_date date, last_date date, temp_total double, temp_readings bigint
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = self.table("ledger", self.SCHEMA, "extract_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return WEATHER.files(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with briefly_staged(
            WEATHER.inspect(repartition_files(batch)), "weather"
        ) as validated:
            is_rejected = F.col("reason") != EMPTY_SERIES_REASON
            days = WEATHER.expand(validated)
            rejected = validated.filter(is_rejected)
            file_counts = validated.groupBy(
                F.col("subject").alias("city"), "extract_date"
            ).agg(
                F.count("*").alias("files"),
                F.count_if(is_rejected).alias("rejected_files"),
            )
            day_counts = days.groupBy("city", "extract_date").agg(
                F.count("*").alias("days_loaded"),
                F.min("obs_date").alias("first_date"),
                F.max("obs_date").alias("last_date"),
                F.sum("temp_mean").alias("temp_total"),
                F.count("temp_mean").alias("temp_readings"),
            )
            self._ledger.merge(
                union_by_name([file_counts, day_counts]), self._add_up, batch_id
            )

            quarantined = rejected.select(*FILE_COLUMNS, "reason")
            run_concurrently(
                self.spark,
                [
                    lambda: self.append_once("days", days, "extract_date", batch_id),
                    lambda: self.append_once(
                        "quarantine", quarantined, "extract_date", batch_id
                    ),
                ],
            )

    def read(self) -> DataFrame:
        sums = ["temp_total", "temp_readings"]
        return (
            self._ledger.read()
            .withColumn("mean_temp_c", F.try_divide(*sums))
            .drop(*sums)
        )

    def _add_up(self, stats: DataFrame) -> DataFrame:
        return stats.groupBy("city", "extract_date").agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in self.SUMS],
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )


class WatchedWeather(LandedWeather):
    """A ``LandedWeather`` that polls a landing directory. Files must be written atomically.

    Spark's file source would skip the empty file left by a failed download, so a rate stream is
    used only to trigger polling. Each micro-batch saves a manifest of previously unseen files to
    ``claims`` before loading any of them, so that a replay loads the same files.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_dir: str):
        super().__init__(spark, folder)
        self._landing_dir = landing_dir
        self._claims = self.table(
            "claims", f"{LISTING_SCHEMA}, batch_id bigint", "batch_id"
        )

    def watch(self, interval: str | None = None) -> DataFrame:
        """Ingest new files, once or every ``interval``, and return the ingestion summary."""
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self.follow(rate_stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        manifest_dir = f"{self.folder}/claims/batch_id={batch_id}"
        if not filesystem.exists(self.spark, f"{manifest_dir}/_complete"):
            seen = self._claims.read().filter(F.col("batch_id") < batch_id)
            listing = list_files(self.spark, self._landing_dir, [[WEATHER.name]])
            with briefly_staged(
                listing.join(seen, "file_path", "left_anti"), "new"
            ) as new_files:
                if new_files.isEmpty():
                    return
                write_parquet(new_files, manifest_dir)
            filesystem.touch(self.spark, f"{manifest_dir}/_complete")
        files = parse_landing_paths(
            read_listed(self._claims.read([batch_id]), self._landing_dir)
        )
        with briefly_staged(files, "landed-files") as landed_files:
            super().apply(landed_files, batch_id)
            invalid_paths = landed_files.filter(F.isnull("feed")).withColumn(
                "reason", F.lit(INVALID_PATH_MESSAGE)
            )
            self.append_once("quarantine", invalid_paths, "extract_date", batch_id)
