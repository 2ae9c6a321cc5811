"""Tests for hub outage similarity against hand-calculated cases and a brute-force pairwise comparison."""

import numpy as np

from shelfwatch import Tables, TimeWindow
from shelfwatch.plans.co_outages import (
    find_candidate_pairs,
    co_outage_clusters,
    co_outage_pairs,
    get_provider_episodes,
)
from tests.networks import Network, day

WINDOW = TimeWindow(day(0), day(100))


def test_chained_pairs_at_similarity_threshold_form_one_cluster(spark, tmp_path):
    network = Network()
    # Each outage is contained in the next, which is four times as long. The last is slightly too long to match.
    for duration_days in (1 / 16, 1 / 4, 1, 4, 16, 64.001):
        network.hub_levels(network.stocked_product()[2], (1, 0), (1 + duration_days, 5))
    tables = Tables.from_folder(spark, network.write(tmp_path))
    pairs_df = co_outage_pairs(tables, WINDOW).select(
        "product_a", "product_b", "similarity"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (product, product + 1, 0.25) for product in (1, 2, 3, 4)
    ]
    assert sorted(map(tuple, co_outage_clusters(tables, WINDOW).collect())) == [
        (p, 1, 5) for p in (1, 2, 3, 4, 5)
    ]


def test_provider_wide_outage_yields_few_candidates_and_no_false_negatives(
    spark, tmp_path
):
    network, rng = Network(), np.random.default_rng(0)
    is_outage = np.zeros((2000, 100 * 8), bool)
    is_outage[:, 400:402] = True
    for timeline in is_outage:
        for start in rng.integers(1, 780, 4):
            timeline[start : start + rng.integers(2, 8)] = True
        transitions = np.flatnonzero(np.diff(timeline)) + 1
        network.hub_levels(
            network.stocked_product()[2],
            *[(i / 8, 0 if timeline[i] else 5) for i in transitions]
        )
    overlap = is_outage.astype(np.float32) @ is_outage.T.astype(np.float32)
    is_similar = np.triu(
        5 * overlap >= np.add.outer(overlap.diagonal(), overlap.diagonal()), 1
    )

    tables = Tables.from_folder(spark, network.write(tmp_path))
    pairs_df = co_outage_pairs(tables, WINDOW).select("product_a", "product_b")
    assert (
        sorted(map(list, pairs_df.collect())) == (np.argwhere(is_similar) + 1).tolist()
    )
    assert (
        find_candidate_pairs(
            get_provider_episodes(tables, WINDOW), WINDOW, 0.25
        ).count()
        < 0.02 * 2000 * 1999 / 2
    )
