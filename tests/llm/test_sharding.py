"""Test sharding against a recursive k-d tree in plain Python and check its invariants."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, floor, length, udf, when

from shelfwatch.llm.sharding import fit_shards
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus where one text makes up a third of the rows and the rest appear three times each."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(400)] * 3 + [
        generate_text(rng, 30)
    ] * 600
    return create_documents_df(spark, list(enumerate(rng.sample(texts, len(texts)))))


def has_contiguous_slots(manifest: pd.DataFrame) -> bool:
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )


def assign_shards_recursively(
    points: list[tuple], n_shards: int, spans: list[float], first_shard: int = 0
) -> dict[int, int]:
    """Map ``(id, size, *coords)`` points with distinct coords to shards. ``spans`` holds each axis's global range."""
    if n_shards == 1:
        return {point[0]: first_shard for point in points}
    widths = [
        (max(values) - min(values)) / span
        for values, span in zip(list(zip(*points))[2:], spans, strict=True)
    ]
    sorted_points = sorted(
        points, key=lambda point: point[2 + widths.index(max(widths))]
    )
    prefix_sums = list(accumulate((point[1] for point in sorted_points), initial=0))
    n_left = n_shards // 2
    split_index = min(
        range(len(prefix_sums)),
        key=lambda i: (abs(prefix_sums[i] - prefix_sums[-1] * n_left / n_shards), -i),
    )
    left = assign_shards_recursively(
        sorted_points[:split_index], n_left, spans, first_shard
    )
    return left | assign_shards_recursively(
        sorted_points[split_index:], n_shards - n_left, spans, first_shard + n_left
    )


def test_shards_match_recursive_kd_tree(spark):
    rng = random.Random(0)
    points = [
        (n, rng.randint(1, 300), rng.gauss(0, 1), rng.expovariate(0.01), rng.random())
        for n in range(600)
    ]
    docs = spark.createDataFrame(
        points, "doc_id long, n long, x double, y double, z double"
    )
    docs = docs.withColumn("text", expr("repeat('x', n - 1)"))
    assigned_df = fit_shards(docs, list(map(col, "xyz")), n_shards=7, slack=0).assign(
        docs
    )
    spans = [max(values) - min(values) for values in list(zip(*points))[2:]]
    assert dict(
        assigned_df.select("doc_id", "shard").collect()
    ) == assign_shards_recursively(points, 7, spans)


def test_shard_sizes_are_balanced_and_only_oversized_groups_are_split(docs, output):
    tree = fit_shards(docs, [length("text")], target_bytes=70_000)
    manifest = tree.manifest(docs).toPandas()
    sizes = manifest.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(tree.n_shards))
        and tree.n_shards == -(-sizes.sum() // 70_000) == 6
    )
    assert (sizes - sizes.mean()).abs().max() <= 3 * manifest["size"].max()
    assert has_contiguous_slots(manifest)
    groups = manifest.groupby("text_crc32").shard.agg(["size", "nunique"])
    assert list(groups[groups["nunique"] > 1]["size"]) == [600]

    tree.write(docs, output)
    for shard, rows in manifest.sort_values("slot").groupby("shard"):
        shard_table = pq.read_table(f"{output}/shard={shard}")
        assert (shard_table.column_names, shard_table["doc_id"].to_pylist()) == (
            docs.columns,
            list(rows.doc_id),
        )


def test_manifest_of_fitted_rows_does_not_recompute_features(spark, docs):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf(returnType="long", useArrow=False)
    def counted_length(text: str) -> int:
        udf_calls.add(1)
        return len(text)

    tree = fit_shards(docs, [counted_length("text")], n_shards=2)
    calls_after_fit = udf_calls.value
    fitted_manifest = to_sorted_tuples(tree.manifest())
    assert udf_calls.value == calls_after_fit > 0
    assert fitted_manifest == to_sorted_tuples(tree.manifest(docs))


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # On this 8x8 grid, the first column holds as many bytes as the other seven combined.
    docs = create_documents_df(
        spark, [(doc_id, "x" * (69 if doc_id % 8 == 0 else 9)) for doc_id in range(64)]
    )
    grid_column = col("doc_id") % 8
    grid_row = floor(col("doc_id") / 8) * 1000
    assigned_df = fit_shards(docs, [grid_column, grid_row], n_shards=4, slack=0).assign(
        docs
    )
    expected = {doc_id: 2 * (doc_id % 8 > 0) + (doc_id >= 32) for doc_id in range(64)}
    assert dict(assigned_df.select("doc_id", "shard").collect()) == expected


def test_edge_case_rows_with_more_shards_than_rows(spark, odd_docs, output):
    non_finite_feature = (
        when(col("doc_id") == 4, float("nan"))
        .when(col("doc_id") == 5, float("-inf"))
        .otherwise(1)
    )
    tree = fit_shards(odd_docs, [col("doc_id"), non_finite_feature], n_shards=16)
    manifest_df = tree.manifest(odd_docs)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert to_sorted_tuples(
        manifest_df.select("doc_id", "size", "text_crc32")
    ) == to_sorted_tuples(expected)
    manifest = manifest_df.toPandas()
    assert manifest.shard.between(0, 15).all() and has_contiguous_slots(manifest)
    assert manifest[manifest.doc_id == 5].shard.nunique() == 1
    assert to_sorted_tuples(tree.assign(odd_docs).drop("shard")) == to_sorted_tuples(
        odd_docs.drop("shard")
    )
    tree.write(odd_docs, output)
    assert to_sorted_tuples(
        spark.read.parquet(output).select(odd_docs.columns)
    ) == to_sorted_tuples(tree.assign(odd_docs))


@pytest.mark.parametrize("goal", [{"n_shards": 16}, {"target_bytes": 100}])
def test_empty_input(no_docs, goal, output):
    tree = fit_shards(no_docs, [length("text")], **goal)
    assert tree.manifest(no_docs).collect() == tree.manifest().collect() == []
    tree.write(no_docs, output)
    assert Path(output, "_SUCCESS").exists() and not list(Path(output).glob("shard=*"))


def test_n_shards_and_target_bytes_are_mutually_exclusive(docs):
    with pytest.raises(ValueError, match="either"):
        fit_shards(docs, [length("text")], n_shards=2, target_bytes=10)
