"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from shelfwatch.sources.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star around its smallest node. The number of edges never grows,
    and the number of iterations for a long chain is logarithmic in its length.
    """
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    current_edges = materialize(oriented_edges.where(col("high") != col("low")))
    while True:
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
        if _is_star_forest(current_edges):
            break
    leaves = current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    return leaves.unionByName(
        leaves.select(col("component").alias("node"), "component").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # A star's centre is a hot key, and Spark's skew join handling applies only when both sides are freshly shuffled.
    return materialize(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "low")
    return (
        edges.join(min_neighbours, "low", "left")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    new_edges = edges.join(
        min_neighbours.withColumnRenamed("node", "high"), "high"
    ).select("low", "lowest")
    return (
        new_edges.union(min_neighbours)
        .toDF("high", "low")
        .where(col("high") != col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select("high", explode(array("high", "low")).alias("node"))
    nodes = endpoints.groupBy("node").agg(
        (bool_or(col("node") == col("high")) & (count("*") > 1)).alias("inner")
    )
    return nodes.where(col("inner")).isEmpty()
