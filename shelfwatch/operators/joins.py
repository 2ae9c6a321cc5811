"""Lookup, as-of and interval overlap joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfwatch.functions.clock import epoch_micros, micros_between
from shelfwatch.functions.columns import ColumnOrName
from shelfwatch.functions.numbers import floor_div
from shelfwatch.limits import MAX_BROADCAST_ROWS, MAX_ROWS_PER_KEY
from shelfwatch.operators.intervals import END, START, length
from shelfwatch.operators.timeline import (
    SAMPLES_PER_HOT_KEY,
    MAX_LONG_KEYS,
    Timeline,
    previous_non_null,
)
from shelfwatch.sources.workspace import materialize

OTHER_START = "other_start"
OTHER_END = "other_end"

# An overlap join salts a bin across several tasks once it holds more left intervals than this.
INTERVALS_PER_LANE = 500

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def lookup_join(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    max_lookup_rows: int,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join events to a lookup table with a few numeric columns and at most ``max_lookup_rows`` rows.

    Spark overestimates the size of a table produced by a join, and would shuffle or even broadcast the events
    instead. A lookup table known to be small is therefore broadcast explicitly. A larger one is shuffled, using a
    shuffle hash join if its partitions are small, which avoids sorting the events. For streaming input, the lookup
    table is materialized once rather than recomputed for every micro-batch.

    Adaptive query execution only splits very large hot keys, and not ahead of an aggregation on the same key. If
    ``events`` is cheap to read twice, set ``spread_by`` to a column such as its id to salt hot keys across several
    tasks. Salting is only valid for inner and left joins.
    """
    spark, join_keys = events.sparkSession, [key]
    if events.isStreaming:
        lookup = materialize(lookup)
    if max_lookup_rows <= MAX_BROADCAST_ROWS.of(spark):
        return events.join(broadcast(lookup), key, how)
    if (
        spread_by
        and not events.isStreaming
        and (salt_counts := _estimate_hot_key_salts(events, key))
    ):
        n_salts = when(
            col(key).isin(*salt_counts), max(salt_counts.values())
        ).otherwise(1)
        events = events.withColumn("_lane", pmod(F.hash(spread_by), n_salts))
        lookup = lookup.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
        join_keys.append("_lane")
    use_hash_join = max_lookup_rows <= MAX_BROADCAST_ROWS.of(spark) * int(
        spark.conf.get(_SHUFFLE_PARTITIONS)
    )
    return events.join(
        lookup.hint("shuffle_hash") if use_hash_join else lookup, join_keys, how
    ).drop("_lane")


def _estimate_hot_key_salts(events: DataFrame, key: str) -> dict[int, int]:
    """Detect hot keys by sampling and return a salt count for each. The estimate only affects load balancing."""
    max_rows_per_key = MAX_ROWS_PER_KEY.of(events.sparkSession)
    samples_per_salt = min(SAMPLES_PER_HOT_KEY, max_rows_per_key)
    counts = (
        events.select(key)
        .sample(samples_per_salt / max_rows_per_key, seed=0)
        .dropna()
        .groupBy(key)
        .count()
    )
    hot_keys = (
        counts.where(col("count") > samples_per_salt)
        .orderBy(desc("count"))
        .limit(MAX_LONG_KEYS)
    )
    return {
        value: math.ceil(n_samples / samples_per_salt)
        for value, n_samples in hot_keys.collect()
    }


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, as the struct ``latest``.

    Both sides must have the ``keys`` and ``time_col`` columns. A side with duplicate keys and timestamps needs an
    ``id`` column as a tiebreaker; the right row with the highest id is used. ``latest`` is null if there is no match.
    """
    identity_cols = [name for name in (*keys, time_col, "id") if name in right.columns]
    payload = struct(*[name for name in right.columns if name not in keys])
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.select(
            *identity_cols, lit(False).alias("_is_left"), payload.alias("_answer")
        ),
        allowMissingColumns=True,
    )
    order_cols = [
        name for name in (time_col, "_is_left", "id") if name in combined.columns
    ]
    scanned = Timeline.of(combined, keys, order_cols).scan(
        latest=previous_non_null("_answer")
    )
    return scanned.rows().where("_is_left").select(*left.columns, "latest")


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per pair of left and right intervals with the same key and a positive overlap.

    The right interval's bounds are renamed to ``other_start`` and ``other_end``; other non-key column names must
    differ between the sides. Intervals must have a positive duration. Each side is read twice, so it should be
    materialized.

    This is a binned range join, so only nearby intervals are compared. Each key's bin width is its mean interval
    duration, so an interval spans two bins on average. To avoid duplicates, a match is emitted only in the bin where
    the overlap starts.
    """
    bin_specs = materialize(_compute_bin_specs(left, right, keys))
    left_bins = _explode_into_bins(left, bin_specs, keys).withColumn(
        "_lane", pmod(xxhash64(*left.columns), "_lanes")
    )
    right_bins = (
        _explode_into_bins(right, bin_specs, keys)
        .withColumn("_lane", explode(sequence(lit(0), col("_lanes") - 1)))
        .withColumnsRenamed({START: OTHER_START, END: OTHER_END})
        .drop("_width", "_lanes")
    )
    overlap_start = greatest(START, OTHER_START)
    overlap_end = least(END, OTHER_END)
    return (
        left_bins.join(right_bins, [*keys, "_cell", "_lane"])
        .where(
            (overlap_start < overlap_end)
            & (_cell(epoch_micros(overlap_start)) == col("_cell"))
        )
        .drop("_cell", "_lane", "_width", "_lanes")
    )


def _compute_bin_specs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the bin width and the number of salts per bin for each key present on both sides."""
    combined = left.select(*keys, START, END, lit(True).alias("is_left")).unionByName(
        right.select(*keys, START, END, lit(False).alias("is_left"))
    )
    bin_width = ceil(avg(length()))
    left_rows_per_bin = count_if("is_left") * (
        bin_width / micros_between(F.min(START), F.max(END))
    )
    return (
        combined.groupBy(*keys)
        .agg(
            bin_width.alias("_width"),
            ceil(left_rows_per_bin / INTERVALS_PER_LANE).alias("_lanes"),
            (bool_or("is_left") & ~bool_and("is_left")).alias("on_both_sides"),
        )
        .where("on_both_sides")
        .drop("on_both_sides")
    )


def _cell(micros: ColumnOrName) -> Column:
    return floor_div(micros, "_width")


def _explode_into_bins(
    intervals: DataFrame, bin_specs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bins = sequence(_cell(epoch_micros(START)), _cell(epoch_micros(END) - 1))
    return intervals.join(bin_specs, list(keys)).withColumn("_cell", explode(bins))
