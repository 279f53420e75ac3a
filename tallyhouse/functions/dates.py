"""Day, week and month expressions. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    substring_index,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def to_date(column: str) -> Column:
    """Parse a strict `yyyy-MM-dd` date, or return null if invalid. A plain cast also accepts `2026-7`."""
    text = col(column)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def month_key(column: str) -> Column:
    """Format a date's month as `yyyy-MM`."""
    return substring_index(col(column).cast("string"), "-", 2)


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(column, weekday(column))


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )
