import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwatch import TimeWindow
from shelfwatch.functions import clock
from shelfwatch.functions.numbers import floor_div, format_double, rounded_div


def test_format_double_returns_shortest_round_trip_string(spark):
    rng = random.Random(0)
    values = [1.0, 100.0, 2.5, 0.0, 0.1 + 0.2, 2e-3, 1e-4, 1e-5, -1.25e7, 1 / 3]
    values += [rng.uniform(-4, 4) * 10 ** rng.randint(-9, 9) for _ in range(3000)]
    df = spark.createDataFrame(
        [(value,) for value in (*values, None)], "k double"
    ).select("k", format_double("k"))
    assert dict(df.collect()) == {
        value: repr(value).removesuffix(".0") for value in values
    } | {None: None}


def test_rounded_and_floor_integer_division(spark):
    cases = [
        (dividend, divisor)
        for dividend in (*range(-13, 14), 10**18 + 5)
        for divisor in (1, 2, 3, 4, 10)
    ]
    df = spark.createDataFrame(cases, "a bigint, b bigint")
    for a, b, rounded, floored in df.select(
        "a", "b", rounded_div("a", "b"), floor_div("a", "b")
    ).collect():
        assert (rounded, floored) == (
            (Decimal(a) / b).quantize(1, ROUND_HALF_UP),
            a // b,
        )


def test_wall_clock_arithmetic_ignores_session_time_zone_dst_gap(strained_spark):
    dst_gap_time = clock.timestamp_lit(datetime(2024, 3, 10, 2, 30, 0, 7))
    df = strained_spark.range(1).select(
        clock.micros_between(clock.timestamp_lit(datetime(2024, 3, 10)), dst_gap_time),
        clock.start_of_hour(dst_gap_time),
        clock.start_of_week(dst_gap_time),
        dst_gap_time + clock.interval_lit(clock.DAY),
    )
    expected = (
        9_000_000_007,
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        datetime(2024, 3, 11, 2, 30, 0, 7),
    )
    assert tuple(df.first()) == expected


def test_periods_are_half_open(spark):
    window = TimeWindow.parse("2024-01-08", "2024-01-22")
    epsilon = timedelta(microseconds=1)
    times = [
        window.start - epsilon,
        window.start,
        window.start + clock.WEEK,
        window.end - epsilon,
        window.end,
        None,
    ]
    df = spark.createDataFrame([(time,) for time in times], "at timestamp_ntz")
    assert [
        index for (index,) in df.select(window.by(clock.WEEK).index("at")).collect()
    ] == [-1, 0, 1, 1, 2, 2]


def test_run_window_spans_seven_days_ending_at_9pm_on_previous_day():
    assert TimeWindow.for_run(date(2024, 3, 4)) == TimeWindow.parse(
        "2024-02-25 21:00", "2024-03-03 21:00"
    )


@pytest.mark.parametrize("end", ["2024-01-08", "2024-01-07"])
def test_rejects_window_with_non_positive_length(end):
    with pytest.raises(ValueError, match="positive length"):
        TimeWindow.parse("2024-01-08", end)


def test_rejects_window_with_time_zone_or_uneven_periods():
    with pytest.raises(ValueError, match="time zone"):
        TimeWindow(datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 2, tzinfo=UTC))
    with pytest.raises(ValueError, match="divided"):
        TimeWindow.parse("2024-01-01", "2024-01-10").by(clock.WEEK)
