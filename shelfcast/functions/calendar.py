"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    hour,
    lit,
    timestamp_add,
    to_date,
    trunc,
)

SUNDAY, SATURDAY = 1, 7


def sunday_week(day: Column | str) -> Column:
    """Return the Sunday-based week number (0-53): the count of Sundays in the year up to and including ``day``."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return dayofweek(day).isin(SUNDAY, SATURDAY).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    day = to_date(timestamp)
    return date_sub(day, dayofweek(day) - SUNDAY)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would apply the session time zone and its DST gaps."""
    return timestamp_add(
        "hour", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")
