"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` all apply a time zone conversion, which shifts
timestamps around DST transitions. These helpers avoid that conversion. Durations stay in integer microseconds
until the final step, so sums are exact and independent of row order.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_sub, expr, hour, weekday

from shelfwatch.functions.columns import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1)


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_lit(value: timedelta) -> Column:
    """Create an interval literal from a timedelta."""
    return expr(f"INTERVAL {value // MICROSECOND} MICROSECONDS")


def steps_between(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Return the number of complete steps from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", column(end) - column(start), interval_lit(step))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return steps_between(start, end, MICROSECOND)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01."""
    return micros_between(timestamp_lit(EPOCH), timestamp)


def seconds(micros: ColumnOrName) -> Column:
    """Convert microseconds to fractional seconds."""
    return column(micros).cast("double") / 1e6


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return column(day).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return column(timestamp).cast("date")


def start_of_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return date_sub(day_of(timestamp), weekday(day_of(timestamp)))


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(day_of(timestamp)) + interval_lit(HOUR) * hour(timestamp)
