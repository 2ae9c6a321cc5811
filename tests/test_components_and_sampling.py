import random
from itertools import pairwise

import pytest

from shelfwatch.operators import sampling
from shelfwatch.operators.components import connected_components


def test_connected_components_match_set_merging_reference(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(-60, 60), 120)))
    star_edges = [(500, leaf) for leaf in range(400, 460)]
    sparse_edges = [
        (rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *sparse_edges, *star_edges[:3], (7000, 7000)]
    groups: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]

    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(group)) for group in groups for node in group
    )


@pytest.mark.parametrize("size", [0, 1, 333, 1000, 5000])
def test_exact_sample_returns_requested_size(spark, monkeypatch, size):
    monkeypatch.setattr(sampling, "BAND_BITS", 3)
    sampled_ids = [
        row.id for row in sampling.exact_sample(spark.range(1000), "id", size).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == min(size, 1000)


def test_exact_sample_depends_on_seed_but_not_partitioning_or_id_order(spark):
    def draw_sample(n_partitions: int, seed: int) -> set[int]:
        df = spark.range(20_000, numPartitions=n_partitions)
        return {row.id for row in sampling.exact_sample(df, "id", 1000, seed).collect()}

    sampled_ids = draw_sample(1, seed=0)
    assert sampled_ids == draw_sample(7, seed=0) != draw_sample(7, seed=1)
    assert 420 < sum(row_id < 10_000 for row_id in sampled_ids) < 580
