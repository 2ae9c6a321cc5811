"""Sharding by a k-d tree over the documents' metadata.

A node that must become several shards is split at the weighted median of its widest dimension, with bytes as
weights. So shards have about equal bytes, and each covers a box of the metadata that a reader can select or skip.
All nodes of a level are split together, in a few passes over a table of numbers that is never sorted. The tree
itself has one entry per shard.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    struct,
    when,
)

from shelfwatch.llm.support.order import (
    KEY,
    QuantileSearch,
    find_weighted_quantiles,
    with_running_totals,
)
from shelfwatch.llm.support.tasks import create_broadcast_table, uniform
from shelfwatch.sources.workspace import materialize

MAX_SHARDS = 1 << 20

_ROWS_PER_BUCKET = 100_000
_MIN_BUCKETS = 64
_SPLITS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "dimension": pa.int32(),
        "bound": KEY,
        "upper_shard": pa.int32(),
    }
)


@dataclass(frozen=True)
class Split:
    """Rows whose key in ``dimension`` is not below ``bound`` move on to the node that starts at ``upper_shard``."""

    dimension: int
    bound: list[float]
    upper_shard: int


@dataclass(frozen=True)
class ShardTree:
    """The splits of each level. A node is known by the first shard below it.

    ``measures`` holds the id and the numbers of each row that the tree was grown for, and none of their texts.
    """

    dimensions: Sequence[Column]
    n_shards: int
    levels: Sequence[Mapping[int, Split]]
    measures: DataFrame

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``shard``, replacing a column of that name, without a shuffle."""
        rows = self._placed(_to_points(docs, self.dimensions))
        return rows.select(
            col("row").withField("shard", col("shard")).alias("row")
        ).select("row.*")

    def manifest(self, docs: DataFrame | None = None) -> DataFrame:
        """Per row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, and the ``slot`` that ``write`` gives it there.

        Slots count from 0 without gaps, in the order of a hash, which mixes a shard's documents for training.
        Without ``docs``, the rows are those that the tree was grown for, and no text is read again.
        """
        measures = (
            self.measures if docs is None else _to_measures(docs, self.dimensions)
        )
        placed = materialize(
            self._placed(measures).select(
                "doc_id", "size", "text_crc32", "shard", "own_draw"
            )
        )
        fullest = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
        bucket = floor(
            col("own_draw") * max(_MIN_BUCKETS, math.ceil(fullest / _ROWS_PER_BUCKET))
        )
        numbered = with_running_totals(
            placed, ["shard"], bucket, ["own_draw", "doc_id"], slot=lit(1)
        )
        return numbered.withColumn("slot", col("slot") - 1).drop("own_draw")

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the rows to Parquet folders ``shard=<n>`` under a new ``path``, in slot order across a folder's files.

        A shard that is too large for one task is written by several.
        """
        placed = self._placed(_to_points(docs, self.dimensions))
        rows = placed.repartitionByRange("shard", "own_draw").sortWithinPartitions(
            "shard", "own_draw"
        )
        fields = [
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() != "shard"
        ]
        rows.select(*fields, "shard").write.partitionBy("shard").parquet(path)

    def _placed(self, rows: DataFrame) -> DataFrame:
        for splits in self.levels:
            rows = _apply_splits(rows, splits)
        return rows


def fit_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    slack: float = 0.05,
) -> ShardTree:
    """Grow the tree for ``docs``, which has ``doc_id`` and ``text``, until each leaf has about ``target_bytes``.

    Alternatively ``n_shards`` gives the target as a share of all bytes. A row's size is the UTF-8 bytes of its text
    plus 1, so 1 for null. ``dimensions`` are numeric expressions over ``docs``; their widths are measured against
    those of the whole corpus, and a value that is null or not finite counts as 0.

    A cut misses its median by at most half the longest document, or half the group of equal texts that it would
    divide. Ties in a dimension are broken by a hash of the text, so equal texts with equal metadata share a shard.
    Only a group above both the longest document and ``slack`` times the target is divided, by id; rows that repeat
    in id too never are. Shards stay empty if there are too few rows. Other columns are ignored, whatever their names.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either n_shards or target_bytes"
        )
    measures = materialize(_to_measures(docs, dimensions))
    points = measures.drop("doc_id", "text_crc32")
    boxes = _collect_bounding_boxes(points, len(dimensions))
    root = boxes[0] if boxes else None
    if n_shards is None:
        n_shards = math.ceil(root.bytes / target_bytes) if root else 1
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")

    levels, leaves_below = [], {0: n_shards}
    while inner := [box for box in boxes if leaves_below[box.shard] > 1]:
        splits = _compute_median_splits(
            points, inner, root, leaves_below, slack * root.bytes / n_shards
        )
        for shard, split in splits.items():
            lower = split.upper_shard - shard
            leaves_below |= {
                shard: lower,
                split.upper_shard: leaves_below[shard] - lower,
            }
        levels.append(splits)
        if max(leaves_below.values()) == 1:
            break
        points = materialize(_apply_splits(points, splits))
        boxes = _collect_bounding_boxes(points, len(dimensions))
    return ShardTree(dimensions, n_shards, levels, measures)


def _to_points(docs: DataFrame, dimensions: Sequence[Column]) -> DataFrame:
    """Each input ``row`` in the root, with its ``size``, its ``point`` and two tie-breaking draws."""
    values = [dimension.cast("double") for dimension in dimensions]
    return docs.select(
        struct("*").alias("row"),
        lit(0).alias("shard"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        array(
            *[when(F.abs(value) < math.inf, value).otherwise(0.0) for value in values]
        ).alias("point"),
        uniform("text").alias("text_draw"),
        uniform("doc_id", "text").alias("own_draw"),
    )


def _to_measures(docs: DataFrame, dimensions: Sequence[Column]) -> DataFrame:
    """The points with only the ``doc_id`` and the ``text_crc32`` of their rows."""
    checksum = crc32(coalesce(col("row.text").cast("string"), lit("")))
    return (
        _to_points(docs, dimensions)
        .withColumns({"doc_id": col("row.doc_id"), "text_crc32": checksum})
        .drop("row")
    )


def _collect_bounding_boxes(points: DataFrame, n_dimensions: int) -> list[Row]:
    """For each node with rows, its ``bytes``, its ``longest`` row, and the ``lows`` and ``highs`` of its points."""
    ends = [
        array(*[end(col("point")[i]) for i in range(n_dimensions)])
        for end in (F.min, F.max)
    ]
    boxes = points.groupBy("shard").agg(F.sum("size"), F.max("size"), *ends)
    return boxes.toDF("shard", "bytes", "longest", "lows", "highs").collect()


def _compute_median_splits(
    points: DataFrame,
    boxes: Sequence[Row],
    root: Row,
    leaves_below: Mapping[int, int],
    largest_group: float,
) -> dict[int, Split]:
    """Split each box's bytes as its leaves are split: in half, or as nearly as an odd number allows."""
    widest, searches = {}, {}
    for box in boxes:
        ranges = zip(box.lows, box.highs, root.lows, root.highs, strict=True)
        widths = [
            (high - low) / (top - bottom or 1) for low, high, bottom, top in ranges
        ]
        dimension = widest[box.shard] = widths.index(max(widths))
        goal = box.bytes * (leaves_below[box.shard] // 2) / leaves_below[box.shard]
        searches[box.shard] = QuantileSearch(
            goal, [box.lows[dimension], 0.0, 0.0], [box.highs[dimension], 1.0, 1.0]
        )
    choices = create_broadcast_table(
        points.sparkSession, widest.items(), pa.schema(list(_SPLITS_SCHEMA)[:2])
    )
    keyed = (
        points.join(choices, "shard")
        .select("shard", _split_key(), "size")
        .toDF("group", "key", "weight")
    )

    def stays_whole(rows: Row) -> bool:
        is_one_text = rows.lows[:2] == rows.highs[:2]
        return rows.weight <= (max if is_one_text else min)(root.longest, largest_group)

    bounds = find_weighted_quantiles(keyed, searches, stays_whole)
    return {
        shard: Split(widest[shard], bound, shard + leaves_below[shard] // 2)
        for shard, bound in bounds.items()
    }


def _split_key() -> Column:
    return array(col("point")[col("dimension")], "text_draw", "own_draw")


def _apply_splits(rows: DataFrame, splits: Mapping[int, Split]) -> DataFrame:
    """Move rows down one level."""
    if splits.keys() == {0}:
        # In the root all rows have the same key, so a join would be planned as a nested loop.
        values = {
            name: when(col("shard") == 0, lit(value))
            for name, value in vars(splits[0]).items()
        }
        with_split = rows.withColumns(values)
    else:
        entries = [(shard, *vars(split).values()) for shard, split in splits.items()]
        with_split = rows.join(
            create_broadcast_table(rows.sparkSession, entries, _SPLITS_SCHEMA),
            "shard",
            "left",
        )
    moved = when(_split_key() >= col("bound"), col("upper_shard")).otherwise(
        col("shard")
    )
    return with_split.withColumn("shard", moved).select(rows.columns)
