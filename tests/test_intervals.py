"""Check the interval operators against brute force on a coarse time grid with many equal and adjacent boundaries."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from shelfwatch import TimeWindow
from shelfwatch.operators import intervals, joins

# Start before the Unix epoch to cover both negative and positive timestamps.
ORIGIN = datetime(1969, 12, 30)
HOUR = timedelta(hours=1)
HOUR_MICROS = 3_600_000_000

Interval = tuple[int, int, int, int]


def generate_random_intervals(seed: int, count: int) -> list[Interval]:
    """Generate (key, id, start, end) tuples with bounds in hours. About half of them have key 1."""
    rng = random.Random(seed)
    starts = [rng.randint(0, 400) for _ in range(count)]
    return [
        (
            rng.choice([1, rng.randint(2, 25)]),
            row_id,
            start,
            start + rng.choice([1, 1, 1, 2, 2, 3, 3, 5, 60]),
        )
        for row_id, start in enumerate(starts)
    ]


def frame(spark: SparkSession, rows: list[Interval], id_col: str = "id") -> DataFrame:
    data = [
        (key, row_id, ORIGIN + start * HOUR, ORIGIN + end * HOUR)
        for key, row_id, start, end in rows
    ]
    return spark.createDataFrame(
        data,
        f"key int, {id_col} bigint, date_start timestamp_ntz, date_end timestamp_ntz",
    )


def to_hour_offset(timestamp: datetime) -> int:
    return (timestamp - ORIGIN) // HOUR


def to_hour_range(interval: Row) -> range:
    return range(to_hour_offset(interval.date_start), to_hour_offset(interval.date_end))


def count_overlaps_by_hour(rows: list[Interval]) -> Counter:
    return Counter(
        (key, hour) for key, _, start, end in rows for hour in range(start, end)
    )


LEFT = generate_random_intervals(1, 150)
RIGHT = generate_random_intervals(2, 90)


def test_merge_combines_overlapping_and_adjacent_intervals(either_spark):
    covered = count_overlaps_by_hour(LEFT)
    starts = sorted(
        (key, hour) for key, hour in covered if (key, hour - 1) not in covered
    )
    ends = sorted(
        (key, hour + 1) for key, hour in covered if (key, hour + 1) not in covered
    )
    expected = [
        (key, start, end, sum(row[0] == key and start <= row[2] < end for row in LEFT))
        for (key, start), (_, end) in zip(starts, ends, strict=True)
    ]
    merged = intervals.merge(frame(either_spark, LEFT), ["key"]).collect()
    assert (
        sorted(
            (
                row.key,
                to_hour_offset(row.date_start),
                to_hour_offset(row.date_end),
                row.n_intervals,
            )
            for row in merged
        )
        == expected
    )


def test_concurrent_interval_counts_match_hourly_counts(either_spark):
    segments = intervals.count_concurrent_intervals(
        frame(either_spark, LEFT), ["key"]
    ).collect()
    depths = [
        ((row.key, hour), row.depth) for row in segments for hour in to_hour_range(row)
    ]
    assert sorted(depths) == sorted(count_overlaps_by_hour(LEFT).items())


def test_overlap_duration_matches_pairwise_sum(either_spark):
    left = count_overlaps_by_hour(LEFT)
    right = count_overlaps_by_hour(RIGHT)
    expected = {key: [0, 0, 0] for key, _ in left + right}
    for key, hour in left + right:
        depths = (left[key, hour], right[key, hour], left[key, hour] * right[key, hour])
        expected[key] = [
            total + depth * HOUR_MICROS
            for total, depth in zip(expected[key], depths, strict=True)
        ]
    actual = intervals.sum_overlap_duration(
        frame(either_spark, LEFT), frame(either_spark, RIGHT), ["key"]
    ).collect()
    assert {
        row.key: [row.left_micros, row.right_micros, row.shared_micros]
        for row in actual
    } == expected


def test_overlap_duration_is_exact_beyond_bigint_range(spark):
    df = frame(spark, [(1, row_id, 0, 100_000) for row_id in range(500)])
    assert (
        intervals.sum_overlap_duration(df, df, ["key"]).first().shared_micros
        == 500 * 500 * 100_000 * HOUR_MICROS
    )


def test_split_by_period_clips_intervals_to_window(spark):
    days = TimeWindow(ORIGIN + 24 * HOUR, ORIGIN + 240 * HOUR).by(24 * HOUR)
    segments = intervals.split_by_period(frame(spark, LEFT), days).collect()
    assert all(row.date_start < row.date_end for row in segments)
    assert sorted(
        (row.id, hour, row.period) for row in segments for hour in to_hour_range(row)
    ) == [
        (row_id, hour, hour // 24 - 1)
        for _, row_id, start, end in LEFT
        for hour in range(max(start, 24), min(end, 240))
    ]


def test_duration_per_period_includes_periods_and_keys_without_events(spark):
    days = TimeWindow(ORIGIN, ORIGIN + 480 * HOUR).by(24 * HOUR)
    rows = [*LEFT, (1, -1, 0, 480)]
    depths = count_overlaps_by_hour(rows)
    totals_df = intervals.sum_duration_per_period(
        frame(spark, rows), spark.range(27).toDF("key"), ["key"], days
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (
            key,
            day,
            HOUR_MICROS * sum(depths[key, 24 * day + hour] for hour in range(24)),
        )
        for key in range(27)
        for day in range(20)
    ]


@pytest.mark.parametrize("intervals_per_lane", [joins.INTERVALS_PER_LANE, 0.3])
def test_overlap_join_finds_each_overlapping_pair_once(
    spark, monkeypatch, intervals_per_lane
):
    monkeypatch.setattr(joins, "INTERVALS_PER_LANE", intervals_per_lane)
    joined = joins.overlap_join(
        frame(spark, LEFT), frame(spark, RIGHT, "other_id"), ["key"]
    ).collect()
    assert sorted((row.id, row.other_id) for row in joined) == [
        (a[1], b[1])
        for a in LEFT
        for b in RIGHT
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]


def test_asof_join_selects_latest_row_and_breaks_ties_by_highest_id(either_spark):
    joined = joins.asof_join(
        frame(either_spark, LEFT), frame(either_spark, RIGHT), ["key"], "date_start"
    ).collect()
    assert len(joined) == len(LEFT)
    assert {
        row.id: row.latest and (to_hour_offset(row.latest.date_start), row.latest.id)
        for row in joined
    } == {
        a[1]: max(
            ((b[2], b[1]) for b in RIGHT if b[0] == a[0] and b[2] <= a[2]), default=None
        )
        for a in LEFT
    }
