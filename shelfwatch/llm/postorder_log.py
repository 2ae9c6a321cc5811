"""Merkle trees stored as append-only postorder logs, with node positions computed arithmetically.

Each parent is the SHA-256 of its children's concatenated digests, all in lowercase hex. Below the root, each group of
``arity`` consecutive nodes has a parent, as does a partial last group. In postorder, a node directly follows its last
leaf and its descendants above that leaf. Leaf ``m`` is preceded only by complete subtrees, which contain
``m // arity**level`` nodes per level, so locating a node requires no index or stored pointers.

Leaves are split into subtree-aligned blocks that can be built independently. Each block's log is a *segment*, and
segment roots are the inputs to the next *tier*, until each tree has a single root. A block is one aggregation group
of bounded size, so building trees and generating proofs require no Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

# The concatenated left and right sibling digests at each level, ordered from leaf to root.
PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with ``arity`` children per node. ``levels`` per segment affects only how the work is partitioned."""

    arity: int = 3
    levels: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.levels < 1:
            raise ValueError(f"{self} is not a possible shape")

    @property
    def span(self) -> int:
        """The maximum number of inputs per segment."""
        return self.arity**self.levels

    def height(self, n_leaves: int) -> int:
        """Return the number of levels above the leaves."""
        return next(level for level in range(64) if self.arity**level >= n_leaves)

    def n_tiers(self, n_leaves: int) -> int:
        """Return the number of tiers needed to build a tree (at least one)."""
        return max(-(-self.height(n_leaves) // self.levels), 1)

    def position(self, last_leaf: Column, level: Column, max_height: int) -> Column:
        """Return the log position of the node at ``level`` ending at ``last_leaf``, for trees up to ``max_height``."""
        return sum(
            (
                _div(last_leaf, self.arity**exponent)
                for exponent in range(1, max_height)
            ),
            last_leaf + level,
        )

    def build_tier(self, inputs: DataFrame, tier: int) -> DataFrame:
        """Build one tier's segments from rows of ``tree``, ``n_leaves``, ``digest`` and a contiguous ``index``."""
        grouped = inputs.groupBy(
            "tree", "n_leaves", _div(col("index"), self.span).alias("block")
        )
        blocks = grouped.agg(
            sort_array(collect_list(struct("index", "digest")))["digest"].alias(
                "digests"
            )
        )
        widths = [
            self.arity ** (tier * self.levels + level) for level in range(self.levels)
        ]
        height = sum((col("n_leaves") > float(width)).cast("long") for width in widths)
        metadata_cols = {
            "tier": lit(tier).cast("long"),
            "n_inputs": size("digests").cast("long"),
            "height": height,
        }
        return (
            blocks.withColumns(metadata_cols)
            .withColumn("log", self._appended("digests"))
            .drop("digests")
        )

    def roots(self, segments: DataFrame) -> DataFrame:
        """Return the segment roots as inputs to the next tier, with ``is_final`` marking the root of a whole tree."""
        is_final = col("n_leaves") <= F.pow(self.span, col("tier") + 1)
        columns = (
            col("block").alias("index"),
            element_at("log", -1).alias("digest"),
            is_final.alias("is_final"),
        )
        return segments.select("tree", "n_leaves", *columns)

    def nodes(self, tiers: Sequence[DataFrame]) -> DataFrame:
        """Return one row per node with its ``tree``, ``position`` in the tree's full log, ``level`` and ``digest``."""
        tier = col("tier")
        level = col("level")
        index = col("index")
        input_end = col("block") * self.span + self._last_input(level, index) + 1
        last_leaf = least(input_end * self._width(tier * self.levels), "n_leaves") - 1
        position = self.position(
            last_leaf, tier * self.levels + level, len(tiers) * self.levels
        )
        return (
            reduce(DataFrame.union, tiers)
            .withColumn("level", explode(sequence((tier > 0).cast("long"), "height")))
            .withColumn("index", explode(sequence(lit(0), self._last_index(level))))
            .select(
                "tree", position, tier * self.levels + level, self._node(level, index)
            )
            .toDF("tree", "position", "level", "digest")
        )

    def with_upper_proofs(self, tiers: Sequence[DataFrame]) -> DataFrame:
        """Return the first tier's segments, each with the ``proof`` from the segment root to the tree root.

        Proofs propagate top-down through the tiers, so siblings near the root are looked up once rather than per leaf.
        """
        empty_proof = array().cast(PROOF_TYPE)
        upper = tiers[-1].withColumn("proof", empty_proof)
        for segments in reversed(tiers[:-1]):
            proofs = self.prove(self.every_input(upper)).select(
                "tree", col("index").alias("block"), "proof"
            )
            upper = segments.join(proofs, ["tree", "block"], "left").withColumn(
                "proof", coalesce("proof", empty_proof)
            )
        return upper

    def every_input(self, segments: DataFrame) -> DataFrame:
        """Explode each segment into one row per input ``index``."""
        start = col("block") * self.span
        return segments.withColumn(
            "index", explode(sequence(start, start + col("n_inputs") - 1))
        )

    def prove(self, segments: DataFrame) -> DataFrame:
        """Add the ``digest`` of the input at ``index`` and prepend its steps within the segment to ``proof``."""

        def build_proof_step(level: Column) -> Column:
            node_idx = _div(col("index") % self.span, self._width(level))
            group_start = node_idx - node_idx % self.arity
            group = sequence(
                group_start,
                least(group_start + self.arity - 1, self._last_index(level)),
            )
            siblings = {
                "before": F.filter(group, lambda i: i < node_idx),
                "after": F.filter(group, lambda i: i > node_idx),
            }
            digests = {
                name: transform(side, lambda i: self._node(level, i))
                for name, side in siblings.items()
            }
            return struct(
                *[array_join(side, "").alias(name) for name, side in digests.items()]
            )

        steps = transform(self._lower_levels(), build_proof_step)
        input_digest = self._node(lit(0), col("index") % self.span)
        return segments.withColumns(
            {"digest": input_digest, "proof": concat(steps, "proof")}
        )

    def _appended(self, digests_col: str) -> Column:
        """Build a segment's log bottom-up by concatenating sibling logs and appending their parent's digest."""

        def merge_child_logs(child_logs: Column) -> Column:
            child_digests = transform(child_logs, lambda log: element_at(log, -1))
            return array_append(
                flatten(child_logs), sha2(array_join(child_digests, ""), 256)
            )

        def build_next_level(logs: Column, _: Column) -> Column:
            starts = sequence(lit(1), size(logs), lit(self.arity))
            sibling_groups = transform(
                starts, lambda start: F.slice(logs, start, self.arity)
            )
            return transform(sibling_groups, merge_child_logs)

        leaf_logs = transform(digests_col, lambda digest: array(digest)).cast(
            "array<array<string>>"
        )
        return aggregate(self._lower_levels(), leaf_logs, build_next_level)[0]

    def _lower_levels(self) -> Column:
        """Return the levels below the root of the current row's segment."""
        return F.slice(lit(list(range(self.levels))), 1, col("height").cast("int"))

    def _node(self, level: Column, index: Column) -> Column:
        """Look up a node's digest in the current row's segment."""
        return col("log")[
            self.position(self._last_input(level, index), level, self.levels)
        ]

    def _last_input(self, level: Column, index: Column) -> Column:
        return least((index + 1) * self._width(level), "n_inputs") - 1

    def _last_index(self, level: Column) -> Column:
        return _div(col("n_inputs") - 1, self._width(level))

    def _width(self, level: Column) -> Column:
        return F.pow(self.arity, level).cast("long")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
