"""Read folders of raw files into DataFrames with one row per file.

Hidden and empty files are included. Each file is read once into a staged table that downstream
steps can scan and filter cheaply.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.parsing import parse_iso_date
from wardlens.sources.scratch import briefly_staged, stage
from wardlens.sources.walk import list_files, read_listed

_LANDING_LAYOUT = r"\A([^/]+)/([^/]+)/([^/]+)/"


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the XLSX files under a folder into a DataFrame with the ``workbooks`` schema."""
    xlsx_files = list_files(spark, folder).filter(F.col("file_path").endswith(".xlsx"))
    with briefly_staged(xlsx_files, "listing") as listing:
        return stage(read_listed(listing, folder), "workbooks")


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] | None = None,
    extract_date: date | None = None,
) -> DataFrame:
    """Read a landing folder into a DataFrame with the ``landed_files`` schema.

    Responses are UTF-8 files at ``<feed>/<yyyy-MM-dd>/<subject>/<any name>``. The subject may be
    percent-encoded. Files outside this layout get a null feed, which excludes them from loading.
    Passing ``feeds`` or ``extract_date`` prunes non-matching folders before they are listed.
    """
    level_filters = (
        [feeds, [extract_date.isoformat()]]
        if extract_date
        else [feeds] if feeds else []
    )
    with briefly_staged(list_files(spark, folder, level_filters), "listing") as listing:
        return stage(parse_landing_paths(read_listed(listing, folder)), "landed-files")


def parse_landing_paths(files: DataFrame) -> DataFrame:
    """Parse the feed, extract date and subject from each file's path, and decode its body."""
    feed, date_str, subject = (
        F.regexp_extract("file_path", _LANDING_LAYOUT, i) for i in (1, 2, 3)
    )
    extract_date = parse_iso_date(date_str)
    # Escape literal plus signs, which URL decoding would otherwise turn into spaces.
    decoded_subject = F.try_url_decode(F.replace(subject, F.lit("+"), F.lit("%2B")))
    text = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    return files.select(
        "file_path",
        F.when(extract_date.isNotNull(), feed).alias("feed"),
        F.coalesce(decoded_subject, subject).alias("subject"),
        extract_date.alias("extract_date"),
        F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")).alias("body"),
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless there are already enough partitions.

    Decoding costs far more per byte than reading, so Spark's input splits can be too coarse.
    Range partitioning keeps adjacent paths together, so each task writes to few date partitions.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= parallelism:
        return files
    return files.repartitionByRange(parallelism, "file_path")
