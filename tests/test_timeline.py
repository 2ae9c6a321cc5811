import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwatch.limits import MAX_ROWS_PER_KEY
from shelfwatch.operators import timeline
from shelfwatch.operators.timeline import (
    Timeline,
    next_value,
    max_before,
    previous_non_null,
    sum_before,
    total,
)

SCHEMA = "key bigint, at timestamp_ntz, id bigint, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate two hot keys (one null) with many tied timestamps and null values, plus keys with few rows."""
    rng = random.Random(3)
    keys = [7] * 200 + [None] * 120 + [rng.randint(-20, 20) for _ in range(150)]
    times = [
        datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=offset)
        for offset in (0, 0, 0, 1, 2, 10**9, -(10**15))
    ]
    return [
        (
            key,
            rng.choice(times),
            i - 50,
            None if 20 < i < 120 else rng.choice([None, -5, 1, 40, i]),
        )
        for i, key in enumerate(keys)
    ]


def brute_force_timeline(rows: list[tuple]) -> dict[int, dict]:
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), *row[1:3])), key=lambda row: row[0]
    ):
        _, _, ids, values = zip(*group, strict=True)
        for i, row_id in enumerate(ids):
            preceding_values = [value for value in values[:i] if value is not None]
            non_null_values = [value for value in values if value is not None]
            expected[row_id] = {
                "next_id": ids[i + 1] if i + 1 < len(ids) else None,
                "previous": preceding_values[-1] if preceding_values else None,
                "highest": max(preceding_values, default=None),
                "so_far": sum(preceding_values),
                "overall": sum(non_null_values) if non_null_values else None,
            }
    return expected


def test_scans_match_brute_force(either_spark, rows):
    scans = {
        "next_id": next_value("id"),
        "previous": previous_non_null("value"),
        "highest": max_before("value"),
        "so_far": sum_before("value"),
        "overall": total("value"),
    }
    scanned_df = (
        Timeline.of(either_spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"])
        .scan(**scans)
        .rows()
    )
    assert scanned_df.columns == ["key", "at", "id", "value", *scans]
    result = scanned_df.collect()
    assert len(result) == len(rows)
    assert {
        row.id: {name: row[name] for name in scans} for row in result
    } == brute_force_timeline(rows)


def test_extract_filters_on_final_values(either_spark, rows):
    predicate = col("next_id").isNull() | (col("next_id") % 3 == 0)
    event_timeline = Timeline.of(
        either_spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"]
    )
    filtered_df = event_timeline.extract(
        predicate, next_id=next_value("id"), so_far=sum_before("value")
    )
    assert sorted(
        map(tuple, filtered_df.select("id", "next_id", "so_far").collect())
    ) == sorted(
        (row_id, row["next_id"], row["so_far"])
        for row_id, row in brute_force_timeline(rows).items()
        if row["next_id"] is None or row["next_id"] % 3 == 0
    )


def test_keys_below_row_limit_are_not_split(spark, rows):
    assert (
        Timeline.of(spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"]).is_cut
        is None
    )


def test_hot_key_with_identical_timestamps_is_split_by_default(spark):
    is_hot = col("id") < 400_000
    skewed_df = spark.range(1_200_000).select(
        when(is_hot, -1).otherwise(col("id") % 5_000).alias("key"),
        when(is_hot, 0).otherwise(col("id")).alias("at"),
        "id",
    )
    segments_df = Timeline.of(skewed_df, ["key"], ["at", "id"]).frame.drop("at", "id")
    max_segment_rows = (
        segments_df.groupBy(*segments_df.columns).count().agg(F.max("count")).first()[0]
    )
    assert max_segment_rows < MAX_ROWS_PER_KEY.default


def test_results_are_correct_when_split_limits_are_reached(
    strained_spark, rows, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_CUTS", 5)
    monkeypatch.setattr(timeline, "MAX_LONG_KEYS", 1)
    event_timeline = Timeline.of(
        strained_spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"]
    )
    assert event_timeline.is_cut is not None
    result = {
        row.id: row.so_far
        for row in event_timeline.scan(so_far=sum_before("value")).rows().collect()
    }
    assert result == {
        row_id: row["so_far"] for row_id, row in brute_force_timeline(rows).items()
    }
