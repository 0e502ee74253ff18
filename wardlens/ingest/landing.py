"""Load landed responses into date-partitioned snapshots and quarantine invalid files.

The output directory contains ``<feed>/parquet``, ``<feed>/csv``, ``<feed>/skipped`` and
``summary``, each partitioned by ``extract_date``. A run overwrites only the partitions in its
input, so it is idempotent and safe to retry after a partial failure.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.calendar import is_among
from wardlens.ingest.feeds import FEEDS, FILE_COLUMNS, SEARCH, Feed
from wardlens.operators.reshape import records, union_by_name
from wardlens.session import run_concurrently
from wardlens.sources.files import read_landing_folder, repartition_files
from wardlens.sources.formats import read_snapshots, write_parquet, write_snapshots
from wardlens.sources.scratch import stage

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = """
    extract_date date, feed string, files bigint, skipped_files bigint, records bigint,
    subjects bigint, first_date date, last_date date, keywords array<string>, status string
"""
_OUTCOME_COLUMNS = ["file_path", "feed", "subject", "extract_date", "reason"]
_RUN_KEYS = ["extract_date", "feed"]


@dataclass(frozen=True)
class LoadedFeed:
    """Result of loading one feed: the written records and each file's skip reason, if any."""

    feed: Feed
    records: DataFrame
    outcomes: DataFrame


def read_feed(spark: SparkSession, feed: Feed, output_dir: str) -> DataFrame:
    """Read all snapshots of a feed from ``output_dir``."""
    file_format = feed.formats[0]
    path = f"{output_dir}/{feed.name}/{file_format}"
    return read_snapshots(spark, path, file_format, feed.schema)


def load_feed(feed: Feed, landed_files: DataFrame, output_dir: str) -> LoadedFeed:
    """Write a feed's records and its skipped files, with reasons, as date-partitioned snapshots."""
    spark = landed_files.sparkSession
    feed_dir = f"{output_dir}/{feed.name}"
    parsed_files = stage(
        feed.inspect(repartition_files(landed_files)).drop("body"), feed.name
    )
    outcomes = parsed_files.select(_OUTCOME_COLUMNS)
    is_skipped = F.col("reason").isNotNull()
    runs = (
        outcomes.groupBy("extract_date")
        .agg(
            F.bool_and(is_skipped).alias("all_bad"),
            F.bool_and(~is_skipped).alias("all_good"),
        )
        .collect()
    )
    all_skipped_dates = [run.extract_date for run in runs if run.all_bad]
    all_valid_dates = [run.extract_date for run in runs if run.all_good]

    rows = feed.expand(parsed_files)
    skipped = outcomes.filter(is_skipped)
    writes = [
        partial(write_snapshots, skipped, f"{feed_dir}/skipped", "csv", all_valid_dates)
    ]
    writes += [
        partial(
            write_snapshots,
            rows,
            f"{feed_dir}/{file_format}",
            file_format,
            all_skipped_dates,
        )
        for file_format in feed.formats
    ]
    run_concurrently(spark, writes)

    in_current_batch = is_among("extract_date", [run.extract_date for run in runs])
    return LoadedFeed(
        feed, read_feed(spark, feed, output_dir).filter(in_current_batch), outcomes
    )


def load_all_feeds(landed_files: DataFrame, output_dir: str) -> DataFrame:
    """Load every feed and return the full summary table, one row per extract date and feed.

    A failure in one feed doesn't stop the others. The feed is marked 'Failed' in the summary, and
    its error is raised after all other output is written. Files that match no known feed are
    listed in ``unrecognised``.
    """
    spark = landed_files.sparkSession
    errors: dict[str, Exception] = {}

    def try_load_feed(feed: Feed) -> LoadedFeed:
        try:
            return load_feed(feed, landed_files, output_dir)
        except Exception as error:
            logger.exception("The %s feed failed", feed.name)
            errors[feed.name] = error
            outcomes = feed.files(landed_files).withColumn(
                "reason", F.lit("The feed failed")
            )
            empty_records = spark.createDataFrame([], feed.schema)
            return LoadedFeed(feed, empty_records, outcomes.select(_OUTCOME_COLUMNS))

    results = run_concurrently(spark, [partial(try_load_feed, feed) for feed in FEEDS])
    write_parquet(
        _find_unrecognised_files(landed_files).drop("body"),
        f"{output_dir}/unrecognised",
    )

    status = F.when(F.col("feed").isin(list(errors)), "Failed").otherwise(
        F.col("status")
    )
    summary = _summarize_runs(landed_files, results).withColumn("status", status)
    write_snapshots(summary, f"{output_dir}/summary", "parquet")
    if errors:
        raise ExceptionGroup(
            f"Feeds failed: {', '.join(sorted(errors))}", list(errors.values())
        )
    return read_snapshots(spark, f"{output_dir}/summary", "parquet", SUMMARY_SCHEMA)


def load_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    extract_date: date | None = None,
) -> DataFrame:
    """Load a landing directory into snapshots, optionally for a single ``extract_date``."""
    landed_files = read_landing_folder(spark, landing_dir, extract_date=extract_date)
    return load_all_feeds(landed_files, output_dir)


def quarantine_files(
    landed_files: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split files into ``accepted`` (unchanged) and ``quarantine`` (with body and reason)."""
    files = repartition_files(landed_files)
    parsed_feeds = [
        feed.inspect(files).select(*FILE_COLUMNS, "reason") for feed in FEEDS
    ]
    validated = stage(
        union_by_name([*parsed_feeds, _find_unrecognised_files(landed_files)]),
        "judged-files",
    )
    is_valid = F.col("reason").isNull()
    accepted = write_parquet(
        validated.filter(is_valid).drop("reason"), f"{output_dir}/accepted"
    )
    return accepted, write_parquet(
        validated.filter(~is_valid), f"{output_dir}/quarantine"
    )


def _find_unrecognised_files(landed_files: DataFrame) -> DataFrame:
    feed = F.col("feed")
    unknown = landed_files.filter(
        feed.isNull() | ~feed.isin([known.name for known in FEEDS])
    )
    return unknown.withColumn("reason", F.lit("The file belongs to no known feed"))


def _summarize_runs(landed_files: DataFrame, results: list[LoadedFeed]) -> DataFrame:
    feeds = records(
        {"feed": feed.name, "empty_status": feed.empty_status} for feed in FEEDS
    )
    expected = (
        landed_files.select("extract_date")
        .dropna()
        .distinct()
        .select("*", F.inline(feeds))
    )

    loaded_subject = F.when(F.col("files") > F.col("skipped_files"), F.col("subject"))
    file_counts = (
        union_by_name(result.outcomes for result in results)
        .groupBy(*_RUN_KEYS, "subject")
        .agg(F.count("*").alias("files"), F.count("reason").alias("skipped_files"))
        .groupBy(*_RUN_KEYS)
        .agg(
            F.sum("files").alias("files"),
            F.sum("skipped_files").alias("skipped_files"),
            F.count(loaded_subject).alias("subjects"),
            F.collect_list(F.when(F.col("feed") == SEARCH.name, loaded_subject)).alias(
                "keywords"
            ),
        )
    )
    record_counts = union_by_name(
        result.records.groupBy(
            "extract_date", F.lit(result.feed.name).alias("feed")
        ).agg(
            F.count("*").alias("records"),
            F.min(result.feed.record_date).alias("first_date"),
            F.max(result.feed.record_date).alias("last_date"),
        )
        for result in results
    )
    count_columns = ["files", "skipped_files", "records", "subjects"]
    return (
        expected.join(file_counts, _RUN_KEYS, "left")
        .join(record_counts, _RUN_KEYS, "left")
        .select(
            *_RUN_KEYS,
            *[F.zeroifnull(column).alias(column) for column in count_columns],
            "first_date",
            "last_date",
            F.sort_array(F.coalesce("keywords", F.array())).alias("keywords"),
            F.when(F.col("records") > 0, "OK")
            .otherwise(F.col("empty_status"))
            .alias("status"),
        )
    )
