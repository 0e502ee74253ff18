"""Calendar expressions that are independent of the session time zone and locale."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
SECONDS_PER_DAY = 86_400

WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Three months each, starting with December.
SEASON_NAMES = ["Winter", "Spring", "Summer", "Autumn"]

# 0001-01-01 and 9999-12-31, as days since 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal. ``lit`` uses Java's legacy calendar, which lacks some valid dates."""
    return F.lit(day and day.isoformat()).cast("date")


def is_among(column: str, values: Iterable[datetime.date | int]) -> Column:
    """Build an ``IN`` predicate for dates or integers, preserving dates like ``date_literal``."""
    literals = [
        f"DATE '{v}'" if isinstance(v, datetime.date) else f"{v:d}" for v in values
    ]
    return F.expr(f"{column} IN ({', '.join(literals)})") if literals else F.lit(False)


def reporting_week(date_col: str) -> list[Column]:
    """Return the ``year`` and ``week_num`` columns of the reporting calendar.

    These are not ISO weeks. Weeks start on Sunday and week 1 always starts on 1 January, so a week
    that spans the year boundary is split in two.
    """
    year_start_offset = F.dayofweek(F.trunc(date_col, "year")) - 1
    week = F.ceil((F.dayofyear(date_col) + year_start_offset) / DAYS_PER_WEEK)
    return [F.year(date_col).alias("year"), week.cast("int").alias("week_num")]


def date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def weekday_name(date_col: str) -> Column:
    """Return the weekday name, 'Monday' to 'Sunday'."""
    return F.lit(WEEKDAY_NAMES)[F.weekday(date_col)]


def is_weekend(date_col: str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= WEEKDAY_NAMES.index("Saturday")


def season(date_col: str) -> Column:
    """Return the meteorological season; winter runs from December to February."""
    return F.lit(SEASON_NAMES)[F.floor(F.month(date_col) % 12 / 3).cast("int")]


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date, or null outside the years 1 to 9999."""
    epoch_day = F.floor(seconds / SECONDS_PER_DAY)
    return F.when(
        epoch_day.between(_FIRST_DAY, _LAST_DAY),
        F.date_from_unix_date(epoch_day.try_cast("int")),
    )


def date_sequence(start: Column | str, num_days: int) -> Column:
    """Return an array of ``num_days`` consecutive dates, beginning with ``start``."""
    return F.array(*[F.date_add(start, offset) for offset in range(num_days)])


def delay_days(arrived_at: Column, date_col: str) -> Column:
    """Return the number of calendar days from the report date to the arrival date."""
    return F.datediff(arrived_at.cast("date"), date_col)
