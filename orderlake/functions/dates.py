"""Date and time expressions that do not depend on the session's time zone or locale."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    get,
    lit,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
)

# English day names in the order of Spark's weekday(), which starts at 0.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz``."""
    return to_utc_ntz(current_timestamp())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``, for comparison with ``timestamp_ntz`` values."""
    return lit(day).cast("timestamp_ntz")


def weekday_name(weekday: Column | str) -> Column:
    """Return the English day name for a ``weekday()`` number."""
    return get(lit(list(WEEKDAY_NAMES)), weekday)


def start_of_month(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def date_range_window(
    column: str, start: int, end: int, *partition_by: str
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` days relative to the current row's date.

    Negative offsets look back. Use it on rows already aggregated by date, so that each
    partition's size is bounded by the number of dates.
    """
    return (
        Window.partitionBy(*partition_by)
        .orderBy(unix_date(column))
        .rangeBetween(start, end)
    )
