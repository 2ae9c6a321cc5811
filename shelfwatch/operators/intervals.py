"""Operators on half-open intervals stored in the ``date_start`` and ``date_end`` columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from shelfwatch.functions.clock import epoch_micros, micros_between, timestamp_lit
from shelfwatch.functions.columns import fill_null
from shelfwatch.functions.numbers import to_big_decimal, decimal_sum
from shelfwatch.operators.timeline import Timeline, next_value, max_before, sum_before
from shelfwatch.periods import PERIOD, Periods, TimeWindow

START = "date_start"
END = "date_end"


def length() -> Column:
    """Return the interval duration in microseconds."""
    return micros_between(START, END)


def total_length() -> Column:
    """Return the total duration of a group's intervals in microseconds."""
    return decimal_sum(length())


def clip_to_bounds(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip intervals to the given bounds, dropping empty and reversed results. A null end is unbounded."""
    clipped = intervals.withColumns(
        {START: greatest(START, start), END: least(END, end)}
    )
    return clipped.where(col(START) < col(END))


def clip_to_window(intervals: DataFrame, window: TimeWindow) -> DataFrame:
    """Clip intervals to a time window."""
    return clip_to_bounds(
        intervals, timestamp_lit(window.start), timestamp_lit(window.end)
    )


def split_by_period(intervals: DataFrame, periods: Periods) -> DataFrame:
    """Split intervals at period boundaries and add the period index to each part."""
    exploded = intervals.withColumn(
        PERIOD, periods.each_between(periods.index(START), periods.index(END))
    )
    return clip_to_bounds(exploded, periods.start(), periods.end())


def merge(
    intervals: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    most_per_key: float = math.inf,
    n_intervals: int | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key and count them in the ``n_intervals`` column.

    Intervals must have a positive duration. For pre-aggregated input, ``weight`` names the column holding the number
    of intervals each row represents. ``most_per_key`` is an upper bound on intervals per key that may allow hot key
    detection to be skipped. ``n_intervals`` is an upper bound on the total, used to size the partitions.
    """
    count = F.count("*") if weight is None else F.sum(weight)
    by_start = intervals.groupBy(*keys, START).agg(
        F.max(END).alias(END), count.alias("n_intervals")
    )
    island_start = when(col("reach").isNull() | (col(START) > col("reach")), col(START))
    timeline = Timeline.of(by_start, keys, [START], most_per_key).sized_for(n_intervals)
    scanned = timeline.scan(reach=max_before(END)).scan(opened=max_before(island_start))
    return (
        scanned.rows()
        .groupBy(*keys, coalesce(island_start, "opened").alias(START))
        .agg(F.max(END).alias(END), F.sum("n_intervals").alias("n_intervals"))
    )


def _borders(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each interval into two (``at``, ``step``) events: +1 at its start and -1 at its end."""
    endpoints = [
        struct(col(at).alias("at"), lit(step).alias("step"))
        for at, step in ((START, 1), (END, -1))
    ]
    return intervals.select(*keys, inline(array(*endpoints)))


def _steps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nonzero net change (``step``) in the active interval count per key and timestamp (``at``)."""
    return (
        _borders(intervals, keys)
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )


def sum_duration_per_period(
    intervals: DataFrame, groups: DataFrame, keys: Sequence[str], periods: Periods
) -> DataFrame:
    """Return each row of ``groups`` once per period, with its key's total duration in that period as ``micros``.

    Intervals must lie within the window. Unlike :func:`split_by_period`, this generates two rows per interval however
    many periods it spans: intervals active at the start of a period count in full, and the total is then adjusted
    for each endpoint inside the period.
    """
    deltas = (
        _borders(intervals, keys)
        .withColumn(PERIOD, periods.index("at"))
        .groupBy(*keys, PERIOD)
        .agg(
            F.sum("step").alias("step"),
            decimal_sum(col("step") * micros_between("at", periods.end())).alias(
                "rest"
            ),
        )
    )
    earlier_periods = (
        Window.partitionBy(*keys)
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    micros = to_big_decimal(
        fill_null(F.sum("step").over(earlier_periods), 0)
    ) * periods.micros + fill_null("rest", 0)
    spine = groups.withColumn(PERIOD, periods.each())
    return spine.join(deltas, [*keys, PERIOD], "left").select(
        *spine.columns, micros.alias("micros")
    )


def count_concurrent_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's time ranges with a constant, positive number of concurrent intervals (``depth``)."""
    scanned = Timeline.of(_steps(intervals, keys), keys, ["at"]).scan(
        before=sum_before("step"), until=next_value("at")
    )
    depth = col("before") + col("step")
    return (
        scanned.rows()
        .where(depth > 0)
        .select(
            *keys, col("at").alias(START), col("until").alias(END), depth.alias("depth")
        )
    )


def sum_overlap_duration(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    most_per_key: float = math.inf,
    n_intervals: int | None = None,
) -> DataFrame:
    """Sum the overlap duration across all pairs of left and right intervals with the same key.

    Returns one row per combination of ``keys`` and the left-side columns ``by``, with the overlap in ``shared_micros``
    and each side's total duration in ``left_micros`` and ``right_micros``. Right intervals are grouped under null
    ``by`` values. Overlapping intervals on the same side count separately. Intervals must not be reversed.

    A sweep line avoids a pairwise join: it tracks the cumulative right-side duration, and a left interval's overlap
    is the increase in that total between its start and end. ``most_per_key`` is an upper bound on intervals per key
    that may allow hot key detection to be skipped. ``n_intervals`` is the approximate total, used to size partitions.
    """
    combined = left.select(
        *keys, *by, START, END, lit(True).alias("is_left")
    ).unionByName(
        right.select(*keys, START, END, lit(False).alias("is_left")),
        allowMissingColumns=True,
    )
    left_step = when(col("is_left"), col("step")).otherwise(0)
    right_step = col("step") - left_step
    at_micros = to_big_decimal(epoch_micros("at"))
    timeline = Timeline.of(
        _steps(combined, [*keys, "is_left", *by]),
        keys,
        ["at", "is_left", *by],
        2 * most_per_key,
    )
    timeline = timeline.sized_for(n_intervals and 2 * n_intervals)
    scanned = timeline.scan(
        running=sum_before(right_step),
        starts_less_ends=sum_before(right_step * at_micros),
    ).rows()
    cumulative_right_micros = col("running") * at_micros - col("starts_less_ends")
    return scanned.groupBy(*keys, *by).agg(
        F.sum(-left_step * at_micros).alias("left_micros"),
        F.sum(-right_step * at_micros).alias("right_micros"),
        F.sum(-left_step * cumulative_right_micros).alias("shared_micros"),
    )
