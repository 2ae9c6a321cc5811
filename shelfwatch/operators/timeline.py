"""Window functions over ordered rows that stay parallel under data skew.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. :class:`Timeline` splits hot keys into
contiguous segments and evaluates the window per segment. Each segment is also aggregated into one summary row, and
the same window over the summaries gives the value carried over from the other segments. No rows are dropped, and
the result matches the plain window regardless of the split points, which only affect load balancing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfwatch.functions.columns import ColumnOrName, column, fill_null
from shelfwatch.limits import MAX_ROWS_PER_KEY
from shelfwatch.operators.partitions import repartition_by_row_count
from shelfwatch.sources.workspace import cached, materialize

# Hot keys are detected by sampling. This is the expected sample count for a key exactly at the row limit.
SAMPLES_PER_HOT_KEY = 48
SAMPLES_PER_SPLIT = 8
# These limits cap everything this module collects or broadcasts. Even when they are reached, no unsplit key has
# more than 1/4,096 of the rows, and a segment has 1/30,000 on average.
MAX_LONG_KEYS = 4_096
MAX_CUTS = 32_768

_SEGMENT = "_segment"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed in segments."""

    value: Column
    # The window function, applied both to the rows of a segment and to a key's segment summaries.
    over: Callable[[Column, WindowSpec], Column]
    # The aggregate that summarises a segment, given the values and their sort key.
    summarise: Callable[[Column, Column], Column]
    # Merges the segment-local result with the carry-over from other segments, which is null for an unsplit key.
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def next_value(value: ColumnOrName) -> Scan:
    """Build a scan for the next row's value, or null in the last row. Input values must not be null."""
    return Scan(
        column(value),
        lambda values, window: lead(values).over(window),
        min_by,
        coalesce,
    )


def previous_non_null(value: ColumnOrName) -> Scan:
    """Build a scan for the last non-null value in the preceding rows, or null if there is none."""
    return Scan(
        column(value),
        over=lambda values, window: last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the running maximum of the preceding values, or null if there are none."""
    return Scan(
        column(value),
        over=lambda values, window: F.max(values).over(_preceding_frame(window)),
        summarise=lambda values, _: F.max(values),
        combine=greatest,
    )


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan for the running sum of the preceding values, or 0 if there are none."""
    return Scan(
        column(value),
        over=lambda values, window: fill_null(
            F.sum(values).over(_preceding_frame(window)), 0
        ),
        summarise=lambda values, _: F.sum(values),
        combine=lambda local, carryover: local + fill_null(carryover, 0),
    )


def total(value: ColumnOrName) -> Scan:
    """Build a scan for the sum of all values of a key, or null if there are none."""
    return Scan(
        column(value),
        over=lambda values, window: F.sum(values).over(_unbounded_frame(window)),
        summarise=lambda values, _: F.sum(values),
        combine=lambda local, carryover: coalesce(carryover, local),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within keys. Create one with :meth:`of`, add columns with :meth:`scan`, end with :meth:`rows`."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # True for rows whose key was split into segments; None if no keys were split.
    is_cut: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        most_per_key: float = math.inf,
        longest: float = math.inf,
    ) -> Timeline:
        """Create a timeline of ``rows`` sorted by ``order``, which must be unique within ``keys``. Null keys are valid.

        Runs a job over the key and order columns to detect hot keys, unless ``most_per_key`` rules them out.
        A key is hot if its row count exceeds the session limit or ``longest``, whichever is lower.
        """
        longest = min(longest, MAX_ROWS_PER_KEY.of(rows.sparkSession))
        split_points = (
            _sample_split_points(rows, keys, order, longest)
            if most_per_key > longest
            else []
        )
        if not split_points:
            return cls(rows, keys, order)
        is_split = xxhash64(*keys).isin(
            sorted({point.key_hash for point in split_points})
        )
        segmented = _with_segment(
            rows, [*keys, *order], [point.position for point in split_points], is_split
        )
        return cls(segmented, keys, order, is_split)

    @property
    def most_per_key(self) -> float:
        """The per-key row bound to pass to :meth:`of` for a subset of these rows, to skip needless hot key detection."""
        return (
            MAX_ROWS_PER_KEY.of(self.frame.sparkSession)
            if self.is_cut is None
            else math.inf
        )

    def sized_for(self, n_rows: int | None) -> Timeline:
        """Repartition for about ``n_rows`` rows. If None, leave partition sizing to adaptive query execution."""
        return (
            self
            if n_rows is None
            else replace(
                self,
                frame=repartition_by_row_count(self.frame, self._partition(), n_rows),
            )
        )

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per scan. Successive calls can build on each other and share one shuffle.

        Rows of hot keys are recomputed for the segment summaries, so the input should be cheap or materialized.
        """
        scanned = self._scan_segments(scans)
        if self.is_cut is not None:
            summaries = [
                scan.summarise(scan.value, self._position()).alias(name)
                for name, scan in scans.items()
            ]
            segments = (
                self.frame.where(self.is_cut)
                .groupBy(*self._partition())
                .agg(*summaries)
            )
            scanned = self._inherit(scanned, self._inheritance(segments, scans), scans)
        return replace(self, frame=scanned)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add row-level derived columns for use in later scans."""
        return replace(self, frame=self.frame.withColumns(columns))

    def rows(self, segment: str | None = None) -> DataFrame:
        """Return the original rows with the scanned columns.

        If ``segment`` is given, add a column of that name holding the segment id, or null for an unsplit key.
        Grouping by the keys and this column requires no additional shuffle.
        """
        segment_id = lit(None).cast("int") if self.is_cut is None else col(_SEGMENT)
        return (
            self.frame.withColumn(segment, segment_id) if segment else self.frame
        ).drop(_SEGMENT)

    def extract(
        self,
        keep: Column,
        needed: Callable[[WindowSpec], Column] | None = None,
        **scans: Scan,
    ) -> DataFrame:
        """Apply the scans and materialize the rows matching ``keep``, computing the input only once.

        The only scanned columns ``keep`` may reference are those from :func:`next_value`. They are final for all but
        the last row of a segment, so only that row is retained provisionally, and it stores the segment summary.
        ``keep`` may also select a key's first row, since that is also the first row of its segment.

        ``needed`` takes a window over all retained rows of a key and returns a predicate that prunes them further.
        Split keys are not pruned, so it must only reject rows that do not affect the result.
        """
        if self.is_cut is None:
            return materialize(
                self._thinned(self._scan_segments(scans).where(keep), needed)
            )
        window = _unbounded_frame(self._window())
        summaries = [
            scan.summarise(scan.value, self._position()).over(window).alias(name)
            for name, scan in scans.items()
        ]
        is_last = (
            col(_SEGMENT).isNotNull() & lead(_SEGMENT).over(self._window()).isNull()
        )
        has_summary = col("_summary").isNotNull()
        scanned = self._scan_segments(scans, _summary=when(is_last, struct(*summaries)))
        candidates = materialize(
            self._thinned(scanned.where(keep | has_summary), needed)
        )
        segments = candidates.where(has_summary).select(
            *self._partition(), "_summary.*"
        )
        carryover = materialize(self._inheritance(segments, scans))
        return (
            self._inherit(candidates, carryover, scans)
            .where(keep)
            .drop(_SEGMENT, "_summary")
        )

    def _thinned(
        self, kept: DataFrame, needed: Callable[[WindowSpec], Column] | None
    ) -> DataFrame:
        if needed is None:
            return kept
        is_split = lit(False) if self.is_cut is None else col(_SEGMENT).isNotNull()
        return (
            kept.withColumn(
                "_needed", is_split | needed(_unbounded_frame(self._window()))
            )
            .where("_needed")
            .drop("_needed")
        )

    def _partition(self) -> list[str]:
        return [*self.keys] if self.is_cut is None else [*self.keys, _SEGMENT]

    def _position(self) -> Column:
        return struct(*self.order) if len(self.order) > 1 else col(self.order[0])

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition()).orderBy(*self.order)

    def _scan_segments(self, scans: dict[str, Scan], **extra_cols: Column) -> DataFrame:
        """Evaluate the scans within each segment, adding all columns at once so they share one pass over the window."""
        window = self._window()
        return self.frame.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
            | extra_cols
        )

    def _inheritance(self, segments: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each segment's carry-over values from the segment summaries of its key."""
        window = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        carryover = [
            scan.over(col(name), window).alias(name) for name, scan in scans.items()
        ]
        return segments.select(
            struct(*self._partition()).alias("_heir"),
            struct(*carryover).alias("_inherited"),
        )

    def _inherit(
        self, scanned: DataFrame, carryover: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        same_segment = [
            col(name).eqNullSafe(col("_heir")[name]) for name in self._partition()
        ]
        combined = {
            name: scan.combine(col(name), col("_inherited")[name])
            for name, scan in scans.items()
        }
        # Safe to broadcast: there are at most MAX_CUTS + MAX_LONG_KEYS segments.
        joined = scanned.join(broadcast(carryover), same_segment, "left")
        return joined.withColumns(combined).drop("_heir", "_inherited")


def _sample_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], longest: float
) -> list[Row]:
    """Sample rows of hot keys as split points, in sort order. Denser ranges get proportionally more splits."""
    samples_per_hot_key = min(SAMPLES_PER_HOT_KEY, longest)
    fraction = samples_per_hot_key / longest
    # Unlike DataFrame.sample, a filter on a hash of the order columns is evaluated at the scan, before any join.
    unit_hash = xxhash64(*order) / 2.0**64 + 0.5
    with cached(
        rows.where(unit_hash < fraction).select(
            *keys, *order, xxhash64(*keys).alias("key_hash")
        )
    ) as sample:
        counts = (
            sample.groupBy("key_hash").count().where(col("count") > samples_per_hot_key)
        )
        hot_key_counts = dict(
            counts.orderBy(desc("count")).limit(MAX_LONG_KEYS).collect()
        )
        if not hot_key_counts:
            return []
        split_fraction = fraction * min(
            1 / SAMPLES_PER_SPLIT, 0.9 * MAX_CUTS / sum(hot_key_counts.values())
        )
        return (
            sample.where(
                (unit_hash < split_fraction) & col("key_hash").isin(*hot_key_counts)
            )
            .orderBy(*keys, *order)
            .limit(MAX_CUTS)
            .select(
                "key_hash",
                to_json(struct(*keys, *order), _JSON_OPTIONS).alias("position"),
            )
            .collect()
        )


def _with_segment(
    rows: DataFrame,
    sort_cols: Sequence[str],
    split_points: Sequence[str],
    is_split: Column,
) -> DataFrame:
    """Assign segment ids to rows of split keys by binary search over the split points, one projection per level."""
    sort_key = struct(*sort_cols)
    split_points_type = ArrayType(rows.select(*sort_cols).schema)
    segment_id = col(_SEGMENT)
    rows = rows.withColumn(_SEGMENT, when(is_split, 0))
    for level in reversed(range(len(split_points).bit_length())):
        midpoints = ",".join(split_points[2**level - 1 :: 2 ** (level + 1)])
        midpoint = get(
            from_json(lit(f"[{midpoints}]"), split_points_type, _JSON_OPTIONS),
            segment_id,
        )
        rows = rows.withColumn(
            _SEGMENT, 2 * segment_id + when(sort_key >= midpoint, 1).otherwise(0)
        )
    return rows
