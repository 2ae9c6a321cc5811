"""Order statistics for groups that are too large for one task: weighted quantiles and running totals."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    least,
    lit,
    struct,
    try_divide,
)

from shelfwatch.llm.support.tasks import create_broadcast_table
from shelfwatch.llm.support.words import lengths_to_offsets

# Each pass uses BINS_PER_GROUP bins per group, reduced to collect at most TOTAL_BINS, but never fewer than two.
BINS_PER_GROUP = 1024
TOTAL_BINS = 1 << 20

KEY = pa.list_(pa.float64())

_SEARCHES_SCHEMA = pa.schema(
    {"group": pa.int64(), "lows": KEY, "highs": KEY, "part": pa.int32()}
)


@dataclass(frozen=True)
class QuantileSearch:
    """Search state for the key at cumulative weight ``goal``. ``lows`` and ``highs`` bound each key component."""

    goal: float
    lows: Sequence[float]
    highs: Sequence[float]

    @property
    def open_part(self) -> int:
        """The index of the first key component that can still vary."""
        return next((i for i, low in enumerate(self.lows) if low < self.highs[i]), 0)


def find_weighted_quantiles(
    df: DataFrame,
    searches: Mapping[int, QuantileSearch],
    is_indivisible: Callable[[Row], bool] = lambda _: False,
) -> dict[int, list[float]]:
    """For each non-empty searched group, find the bound where the weight of ``key < bound`` is closest to its goal.

    ``df`` must have an integer ``group``, a ``key`` array of finite doubles and a positive integer ``weight``.
    It is scanned a few times but never sorted: each pass builds a weighted histogram with map-side aggregation and
    narrows the search to the bin containing the goal. Equal keys are never split, nor is a bin for which
    ``is_indivisible`` returns true given its ``weight``, ``lows`` and ``highs``.
    """
    bounds = {}
    while searches:
        next_searches = {}
        for target_bin in _find_target_bins(df, searches):
            if target_bin.lows != target_bin.highs and not is_indivisible(target_bin):
                next_searches[target_bin.group] = QuantileSearch(
                    target_bin.missing, target_bin.lows, target_bin.highs
                )
            elif 2 * target_bin.missing >= target_bin.weight:
                bounds[target_bin.group] = [
                    *target_bin.highs[:-1],
                    math.nextafter(target_bin.highs[-1], math.inf),
                ]
            else:
                bounds[target_bin.group] = target_bin.lows
        searches = next_searches
    return bounds


def _find_target_bins(
    df: DataFrame, searches: Mapping[int, QuantileSearch]
) -> Iterator[Row]:
    """Yield the bin containing each group's goal. ``missing`` is the goal minus the weight of all preceding bins."""
    bins = (
        _build_histogram(df, searches)
        .toArrow()
        .sort_by([("group", "ascending"), ("bin", "ascending")])
    )
    weights = bins["weight"].to_numpy()
    groups, starts = np.unique(bins["group"].to_numpy(), return_index=True)
    for group, (start, end) in zip(groups, pairwise([*starts, len(bins)]), strict=True):
        prefix_sums = lengths_to_offsets(weights[start : end - 1])
        goal = searches[group].goal
        bin_index = np.searchsorted(prefix_sums, goal, "right") - 1
        yield Row(
            missing=float(goal - prefix_sums[bin_index]),
            **bins.slice(start + bin_index, 1).to_pylist()[0]
        )


def _build_histogram(
    df: DataFrame, searches: Mapping[int, QuantileSearch]
) -> DataFrame:
    """Aggregate ``weight`` and key bounds (``lows``, ``highs``) in equal-width bins of each search's ``open_part``."""
    states = [
        (group, search.lows, search.highs, search.open_part)
        for group, search in searches.items()
    ]
    n_bins = max(2, min(BINS_PER_GROUP, TOTAL_BINS // len(states)))
    key_indices = range(len(states[0][1]))
    key = col("key")
    lows = col("lows")
    highs = col("highs")
    part = col("part")
    normalized_key = coalesce(
        try_divide(key[part] - lows[part], highs[part] - lows[part]), lit(0.0)
    )
    return (
        df.join(
            create_broadcast_table(df.sparkSession, states, _SEARCHES_SCHEMA), "group"
        )
        .where(reduce(and_, (key[i].between(lows[i], highs[i]) for i in key_indices)))
        .groupBy(
            "group", least(floor(normalized_key * n_bins), lit(n_bins - 1)).alias("bin")
        )
        .agg(
            F.sum("weight").alias("weight"),
            array(*[F.min(key[i]) for i in key_indices]).alias("lows"),
            array(*[F.max(key[i]) for i in key_indices]).alias("highs"),
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    **values: Column
) -> DataFrame:
    """Add a running total for each value, partitioned by ``keys`` and ordered by ``bucket``, then ``order_by``.

    A task holds one bucket's rows or one key's bucket totals, never all rows for a key. ``df`` is scanned twice.
    The keys and the bucket must be non-null.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = bucketed_df.groupBy(*keys, "_bucket").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets = struct(
        *[
            coalesce(F.sum(name).over(preceding_buckets), lit(0)).alias(name)
            for name in values
        ]
    )
    return (
        bucketed_df.join(
            totals_df.select(*keys, "_bucket", offsets.alias("_before")),
            [*keys, "_bucket"],
        )
        .withColumns(
            {
                name: col("_before")[name] + F.sum(value).over(in_bucket)
                for name, value in values.items()
            }
        )
        .drop("_bucket", "_before")
    )
