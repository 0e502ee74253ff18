"""Build a weekly history per keyword from downloads that are each normalised to their own peak."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.ingest.feeds import SEARCH
from wardlens.operators.reshape import union_by_name
from wardlens.sources.files import repartition_files
from wardlens.sources.formats import write_csv, write_parquet
from wardlens.sources.scratch import stage

# The snapshot date is wrapped in a struct for a null-safe join, as the oldest snapshot's is null.
_SNAPSHOT_KEYS = ["keyword", "snapshot"]


def write_search_history(
    trends: DataFrame, landed_files: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``search_history.parquet`` and ``skipped_files.csv``, and return the history."""
    inspected = stage(
        SEARCH.inspect(repartition_files(landed_files)).drop("body"), "search"
    )
    file_statuses = inspected.select("file_path", "subject", "extract_date", "reason")
    write_csv(
        file_statuses.filter(F.isnotnull("reason")), f"{output_dir}/skipped_files.csv"
    )
    history = stitch_snapshots(union_by_name([SEARCH.expand(inspected), trends]))
    return write_parquet(history, f"{output_dir}/search_history.parquet")


def stitch_snapshots(volumes: DataFrame) -> DataFrame:
    """Return the latest volume per keyword and week, rescaled to the keyword's latest snapshot.

    A snapshot is a keyword's rows for one ``extract_date``; a null date sorts as the oldest. Its
    scale factor is that of the next newer snapshot, multiplied by the ratio of newer to older
    volume over their overlapping weeks. The ratio defaults to 1 if there is no overlap or either
    side has no volume in it. Duplicate weeks within a snapshot are reduced to their maximum volume,
    so the number of calendar dates bounds the size of every window partition.
    """
    newest_first = F.desc_nulls_last("snapshot.extract_date")
    week_window = Window.partitionBy("keyword", "week_start").orderBy(newest_first)
    weekly_volumes = (
        volumes.dropna(subset=["week_start", "search_volume"])
        .groupBy("keyword", F.struct("extract_date").alias("snapshot"), "week_start")
        .agg(F.max("search_volume").alias("search_volume"))
        .withColumn(
            "newer",
            F.lag(F.struct("snapshot.extract_date", "search_volume")).over(week_window),
        )
    )
    weekly_volumes = stage(weekly_volumes, "search-weeks")

    # Of the newer snapshots that supersede a snapshot's weeks, only the oldest can be adjacent.
    older_sum = F.sum("search_volume")
    newer_sum = F.sum("newer.search_volume")
    overlaps = (
        weekly_volumes.groupBy(*_SNAPSHOT_KEYS, "newer.extract_date")
        .agg(
            F.when((older_sum > 0) & (newer_sum > 0), newer_sum / older_sum).alias(
                "ratio"
            )
        )
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            F.min("extract_date").alias("overlaps"),
            F.min_by("ratio", "extract_date").alias("ratio"),
        )
    )
    keyword_window = Window.partitionBy("keyword").orderBy(newest_first)
    is_adjacent = F.col("overlaps") == F.lag("snapshot.extract_date").over(
        keyword_window
    )
    ratios = overlaps.withColumn(
        "step", F.coalesce(F.when(is_adjacent, F.col("ratio")), F.lit(1.0))
    )
    factors = ratios.select(
        *_SNAPSHOT_KEYS, F.product("step").over(keyword_window).alias("scale_factor")
    )

    return (
        weekly_volumes.filter(F.isnull("newer"))
        .join(factors, _SNAPSHOT_KEYS)
        .select(
            "keyword",
            "week_start",
            "snapshot.extract_date",
            "search_volume",
            "scale_factor",
            (F.col("search_volume") * F.col("scale_factor")).alias("scaled_volume"),
        )
    )
