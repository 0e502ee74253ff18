"""Parsers for the three landed feeds: weather series, search exports and bed records.

Each feed is decoded in two steps. ``inspect`` parses every file and sets a rejection ``reason`` on
invalid ones; ``expand`` explodes the valid ones into typed rows. Both steps run entirely in the
JVM without a shuffle, and neither fails on malformed input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions import parsing
from wardlens.functions.calendar import SECONDS_PER_DAY, epoch_date
from wardlens.operators.reshape import records
from wardlens.sources.schemas import SCHEMAS, WEATHER_MEASURES

FILE_COLUMNS = ["file_path", "feed", "subject", "extract_date", "body"]

# Rejection reason for a well-formed weather response with an empty time range.
EMPTY_SERIES_REASON = "The series holds no day"

# Use variant fields so that a type mismatch in one field doesn't invalidate the whole object.
_WEATHER_RESPONSE_SCHEMA = """struct<
    latitude: variant, longitude: variant, start_s: bigint, end_s: bigint, step_s: bigint,
    utc_offset_s: bigint, variables: array<array<double>>
>"""
_BED_RESPONSE_SCHEMA = """array<struct<
    date: variant, trust_code: variant, metric_name: variant, metric_value: variant
>>"""


@dataclass(frozen=True)
class Feed:
    """Parsing, storage and reporting configuration for one feed."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    unpack: Callable[[DataFrame], DataFrame]
    record_fields: str
    record_date: str
    formats: tuple[str, ...] = ("parquet", "csv")
    empty_status: str = "No data retrieved"

    @property
    def schema(self) -> str:
        """The schema of the decoded rows."""
        return f"file_path string, extract_date date, {self.record_fields}"

    def files(self, landed_files: DataFrame) -> DataFrame:
        """Filter the landed files to this feed."""
        return landed_files.filter(F.col("feed") == self.name)

    def inspect(self, landed_files: DataFrame) -> DataFrame:
        """Parse this feed's files, setting ``reason`` on those with no loadable records."""
        return self.parse(self.files(landed_files))

    def expand(self, parsed_files: DataFrame) -> DataFrame:
        """Explode the valid files returned by ``inspect`` into one row per record."""
        return self.unpack(parsed_files.filter(F.col("reason").isNull()))


def _with_columns_evaluated_once(files: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so Spark doesn't re-evaluate them in later filters."""
    return files.select("*", F.inline(records([columns])))


def _rejection_reason(checks: Mapping[str, Column]) -> Column:
    """Return the message of the first failed validation check, or null if all pass."""
    checks = {"The body is empty": F.col("body") != "", **checks}
    failures = [
        F.when(~check.eqNullSafe(True), message) for message, check in checks.items()
    ]
    return F.coalesce(*failures).alias("reason")


def _parse_weather(files: DataFrame) -> DataFrame:
    parsed = _with_columns_evaluated_once(
        files, json=parsing.parse_json(F.col("body"), _WEATHER_RESPONSE_SCHEMA)
    )
    parsed = parsed.select(*FILE_COLUMNS, "json.is_whole", "json.content.*")

    duration = F.try_subtract("end_s", "start_s")
    num_days = F.greatest(F.ceil(F.try_divide(duration, "step_s")), F.lit(0))
    local_start = F.try_add("start_s", "utc_offset_s")
    local_end = F.try_add(local_start, F.try_multiply(num_days - 1, "step_s"))
    checks = {
        "The body is not complete JSON": F.col("is_whole"),
        "The time axis is missing or not in whole seconds": (
            duration.isNotNull() & local_start.isNotNull() & F.col("step_s").isNotNull()
        ),
        "The step is shorter than a day": F.col("step_s") >= SECONDS_PER_DAY,
        "There are not eight numeric series": F.array_size("variables")
        == len(WEATHER_MEASURES),
        "A series doesn't match the time axis": F.forall(
            "variables", lambda series: F.array_size(series) == num_days
        ),
        EMPTY_SERIES_REASON: num_days > 0,
        "The time axis lies outside the calendar": epoch_date(local_start)
        <= epoch_date(local_end),
    }
    return parsed.select(
        *FILE_COLUMNS,
        _rejection_reason(checks),
        parsing.json_number(F.col("latitude")).alias("latitude"),
        parsing.json_number(F.col("longitude")).alias("longitude"),
        local_start.alias("local_start_s"),
        "step_s",
        "variables",
    )


def _unpack_weather(files: DataFrame) -> DataFrame:
    series = [
        F.get("variables", index).alias(name)
        for index, name in enumerate(WEATHER_MEASURES)
    ]
    exploded = files.select(
        "*", F.posexplode(F.arrays_zip(*series)).alias("position", "day")
    )
    return exploded.select(
        "file_path",
        "extract_date",
        epoch_date(F.col("local_start_s") + F.col("position") * F.col("step_s")).alias(
            "obs_date"
        ),
        F.col("subject").alias("city"),
        "latitude",
        "longitude",
        *[
            parsing.finite_or_null(F.col("day")[name]).alias(name)
            for name in WEATHER_MEASURES
        ],
    )


def _parse_search(files: DataFrame) -> DataFrame:
    parsed = _with_columns_evaluated_once(
        files, lines=parsing.split_csv_lines(F.col("body"))
    )
    header = parsing.csv_fields(F.get("lines", 0))
    parsed = _with_columns_evaluated_once(
        parsed,
        date_field=F.array_position(header, "date").cast("int") - 1,
        volume_field=F.array_position(header, F.col("subject")).cast("int") - 1,
    )
    checks = {
        "The header has no date column": F.col("date_field") >= 0,
        "The header has no column for the keyword": F.col("volume_field") >= 0,
        "No line follows the header": F.array_size("lines") > 1,
    }
    return parsed.select("*", _rejection_reason(checks))


def _unpack_search(files: DataFrame) -> DataFrame:
    lines = files.withColumn(
        "line", F.explode(F.slice("lines", 2, F.array_size("lines")))
    )
    return lines.withColumn("fields", parsing.csv_fields(F.col("line"))).select(
        "file_path",
        "extract_date",
        parsing.parse_iso_date(F.get("fields", "date_field")).alias("week_start"),
        parsing.parse_count(F.get("fields", "volume_field")).alias("search_volume"),
        F.col("subject").alias("keyword"),
    )


def _parse_beds(files: DataFrame) -> DataFrame:
    def parse_report(report: Column) -> Column:
        return F.struct(
            parsing.parse_iso_date(parsing.json_string(report["date"])).alias(
                "report_date"
            ),
            parsing.json_string(report["trust_code"]).alias("trust_code"),
            parsing.json_string(report["metric_name"]).alias("metric_name"),
            parsing.json_number(report["metric_value"]).alias("metric_value"),
        )

    parsed = _with_columns_evaluated_once(
        files, json=parsing.parse_json(F.col("body"), _BED_RESPONSE_SCHEMA)
    )
    checks = {
        "The body is not complete JSON": F.col("json.is_whole"),
        "The body is not an array of objects": F.forall("json.content", F.isnotnull),
        "The array is empty": F.array_size("json.content") > 0,
    }
    reports = F.transform("json.content", parse_report).alias("reports")
    return parsed.select(*FILE_COLUMNS, _rejection_reason(checks), reports)


def _unpack_beds(files: DataFrame) -> DataFrame:
    return files.select("file_path", "extract_date", F.inline("reports"))


WEATHER = Feed(
    "weather", _parse_weather, _unpack_weather, SCHEMAS["weather"], "obs_date"
)
SEARCH = Feed("search", _parse_search, _unpack_search, SCHEMAS["trends"], "week_start")
BEDS = Feed(
    "beds",
    _parse_beds,
    _unpack_beds,
    "report_date date, trust_code string, metric_name string, metric_value double",
    "report_date",
    formats=("csv",),
    empty_status="Manual download required",
)
FEEDS = (WEATHER, SEARCH, BEDS)
