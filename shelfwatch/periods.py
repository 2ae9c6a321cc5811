"""Reporting windows and their division into days, weeks or other equal periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

from shelfwatch.functions.clock import (
    MICROSECOND,
    WEEK,
    day_of,
    interval_lit,
    timestamp_lit,
    steps_between,
)
from shelfwatch.functions.columns import ColumnOrName, column

PERIOD = "period"

# A weekly run covers the seven days ending three hours before the start of its run date.
RUN_LENGTH = WEEK
RUN_LAG = timedelta(hours=3)


@dataclass(frozen=True)
class TimeWindow:
    """A range of wall-clock times from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "A window is given in wall-clock times, without a time zone"
            )
        if self.end <= self.start:
            raise ValueError(
                f"A window must have a positive length, but runs from {self.start} to {self.end}"
            )

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def parse(cls, start: str, end: str) -> TimeWindow:
        """Parse a window from two ISO dates or timestamps. A date without a time is treated as midnight."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @classmethod
    def for_run(cls, run_date: date) -> TimeWindow:
        """Return the one-week lookback window for a run date, from 21:00 to 21:00."""
        end = datetime.combine(run_date, time()) - RUN_LAG
        return cls(end - RUN_LENGTH, end)

    @property
    def length(self) -> timedelta:
        return self.end - self.start

    @property
    def micros(self) -> int:
        return self.length // MICROSECOND

    @property
    def seconds(self) -> float:
        return self.length.total_seconds()

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Return a predicate for timestamps within the window that can be pushed down to the scan."""
        return (column(timestamp) >= timestamp_lit(self.start)) & (
            column(timestamp) < timestamp_lit(self.end)
        )

    def by(self, length: timedelta) -> Periods:
        """Divide the window into periods of the given length."""
        return Periods(self, length)

    def whole(self) -> Periods:
        """Return the window as a single period."""
        return Periods(self, self.length)


@dataclass(frozen=True)
class Periods:
    """A window divided into equal periods, indexed from 0 in the ``period`` column.

    Metrics treat each period as an independent window and compute all periods in one pass over the data.
    """

    window: TimeWindow
    length: timedelta

    def __post_init__(self) -> None:
        if self.length <= timedelta(0) or self.window.length % self.length:
            raise ValueError(
                f"A window of {self.window.length} can't be divided into periods of {self.length}"
            )

    @property
    def count(self) -> int:
        return self.window.length // self.length

    @property
    def micros(self) -> int:
        """The length of one period in microseconds."""
        return self.length // MICROSECOND

    def first_days(self) -> list[date]:
        """Return the start date of each period."""
        return [
            (self.window.start + index * self.length).date()
            for index in range(self.count)
        ]

    def index(self, timestamp: ColumnOrName) -> Column:
        """Return a timestamp's period index: -1 before the window, and ``count`` after it or if null (never)."""
        timestamp = column(timestamp)
        start = timestamp_lit(self.window.start)
        index = steps_between(start, timestamp, self.length).cast("int")
        return (
            when(timestamp < start, -1)
            .when(timestamp < timestamp_lit(self.window.end), index)
            .otherwise(self.count)
        )

    def each(self) -> Column:
        """Explode a row into one row per period."""
        return explode(sequence(lit(0), lit(self.count - 1)))

    def each_between(self, first: Column, last: Column) -> Column:
        """Explode a row into one row per period from ``first`` through ``last``, or drop it if the range is empty."""
        first = greatest(first, lit(0))
        last = least(last, lit(self.count - 1))
        return explode(when(first <= last, sequence(first, last)))

    def start(self) -> Column:
        """Return the inclusive start timestamp of a row's period."""
        return timestamp_lit(self.window.start) + interval_lit(self.length) * col(
            PERIOD
        )

    def end(self) -> Column:
        """Return the exclusive end timestamp of a row's period."""
        return self.start() + interval_lit(self.length)

    def first_day(self) -> Column:
        """Return the start date of a row's period."""
        return day_of(self.start())
