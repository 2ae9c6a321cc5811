"""Test top-k search against brute-force scoring."""

import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm import queries
from shelfwatch.llm.max_score import Postings, ShardIndex
from shelfwatch.llm.search import count_blocks, quantize, top_k
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS = st.dictionaries(st.integers(0, 12), st.integers(-9, 9))


def build_shard_index(vectors: list[dict[int, int]]) -> ShardIndex:
    offsets = np.cumsum([0, *map(len, vectors)])
    terms, weights = (
        np.array([entry for vector in vectors for entry in vector.items()], np.int64)
        .reshape(-1, 2)
        .T
    )
    return ShardIndex(np.arange(len(vectors)), offsets, terms, weights)


def brute_force_search(
    query: dict, excluded_id: int, rows: list[tuple[int, dict]], k: int
) -> list[tuple[int, int]]:
    scores = [
        (vec_id, sum(weight * vector.get(term, 0) for term, weight in query.items()))
        for vec_id, vector in rows
    ]
    return sorted(
        (hit for hit in scores if hit[0] != excluded_id),
        key=lambda hit: (-hit[1], hit[0]),
    )[:k]


def compute_expected_top_k(
    rows: list[tuple[int, list[float]]], scale: int, k: int
) -> list[tuple]:
    sparse_vectors = [
        (vec_id, {dim: math.floor(scale * x) for dim, x in enumerate(values)})
        for vec_id, values in rows
    ]
    return sorted(
        (vec_id, rank, *hit)
        for vec_id, query in sparse_vectors
        if vec_id % 10 == 0
        for rank, hit in enumerate(
            brute_force_search(query, vec_id, sparse_vectors, k), start=1
        )
    )


@given(
    st.lists(VECTORS, min_size=1, max_size=50),
    st.lists(VECTORS, max_size=5),
    st.integers(1, 6),
)
def test_shard_search_matches_brute_force_with_ties_and_negative_scores(
    vectors, query_vectors, k
):
    index = build_shard_index(vectors)
    for query in query_vectors:
        hits = zip(
            *index.search(list(query), list(query.values()), k, own_id=0), strict=True
        )
        assert list(hits) == brute_force_search(query, 0, list(enumerate(vectors)), k)


def test_frequent_low_weight_terms_are_only_probed_for_competitive_rows(monkeypatch):
    rng = random.Random(0)
    vectors = [
        {1: rng.randint(1, 3), 2: 1}
        | ({0: rng.randint(50, 999)} if n % 100 == 0 else {})
        for n in range(5000)
    ]
    visited = []
    traverse = Postings.traverse
    probe = Postings.probe
    monkeypatch.setattr(
        Postings,
        "traverse",
        lambda self, *args: visited.extend(self.weights) or traverse(self, *args),
    )
    monkeypatch.setattr(
        Postings, "probe", lambda self, rows: visited.extend(rows) or probe(self, rows)
    )
    hits = zip(
        *build_shard_index(vectors).search([0, 1, 2], [1, 1, 1], 3, None), strict=True
    )
    assert list(hits) == brute_force_search(
        {0: 1, 1: 1, 2: 1}, -1, list(enumerate(vectors)), 3
    )
    assert len(visited) < 70


def test_edge_case_rows_across_shards_and_blocks(spark):
    rng = random.Random(0)
    valid_rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(6)]) for vec_id in range(60)
    ]
    valid_rows += [
        valid_rows[10],
        (61, valid_rows[3][1]),
        (70, []),
        (71, [0.5]),
        (80, [-1e8] * 6),
    ]
    invalid_rows = [
        (90, None),
        (91, [1.0, None]),
        (92, [math.nan]),
        (93, [-math.inf]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<double>"
        )
    )
    vectors = quantize(df, scale=4)
    hits_df = top_k(
        vectors.where("vec_id % 10 = 0"),
        vectors,
        k=4,
        shard_postings=70,
        block_postings=20,
    )
    assert sorted(map(tuple, hits_df.collect())) == compute_expected_top_k(
        valid_rows, scale=4, k=4
    )


def run_top_k_search(spark, rows: list[tuple], k: int) -> list[tuple]:
    vectors = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=256
    )
    return sorted(
        map(tuple, top_k(vectors.where("vec_id % 10 = 0"), vectors, k).collect())
    )


def test_scores_are_exact_for_large_query_and_candidate_components(spark):
    # Some scores are far below the int64 minimum but fall outside the top k; in others, large products cancel out.
    query_rows = [(0, [1.0, 0.0]), (10, [0.0, 2e7]), (20, [0.0, 0.0, 1e12, 1e12, 1.0])]
    large_vectors = [
        [2e7, 0.0],
        [1e12, -1e12],
        [0.0, 0.0, 1e12, -1e12, 3.0],
        [-1e30, -1e300, -1e12],
        [0.0] * 5 + [1e30],
    ]
    rows = query_rows + list(
        enumerate(
            [*large_vectors, [0.5, 0.5, 0.01], [0.25, -0.1, 0.0, -0.001]], start=1
        )
    )
    hits = run_top_k_search(spark, rows, k=6)
    assert hits == compute_expected_top_k(rows, scale=256, k=6)
    assert {(0, 2, 1, 1_310_720_000_000), (20, 2, 3, 3 * 256**2)} <= set(hits)


@pytest.mark.parametrize("component", [2e7, -2e7])
def test_raises_when_top_k_score_overflows_int64(spark, component):
    with pytest.raises(
        Exception,
        match="query 0 and vector 1 is among the best, but does not fit 64 bits",
    ):
        run_top_k_search(spark, [(0, [2e7]), (1, [component]), (2, [1.0])], k=2)


def test_high_dimensional_vectors(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(7, 20_000)).tolist()))
    assert run_top_k_search(spark, rows, k=3) == compute_expected_top_k(
        rows, scale=256, k=3
    )


def test_sparse_vectors_with_explicit_term_ids(spark):
    rows = [
        (1, [7, 10**12], [2, 2**40]),
        (2, [10**12], [3]),
        (3, [5, 7], [9, -1]),
        (4, None, [1]),
    ]
    vectors = spark.createDataFrame(
        rows, "vec_id long, terms array<long>, weights array<long>"
    )
    hits_df = top_k(vectors.where("vec_id = 1"), vectors, k=5)
    assert sorted(map(tuple, hits_df.collect())) == [
        (1, 1, 2, 3 * 2**40),
        (1, 2, 3, -2),
    ]


def test_blocks_are_split_only_to_fill_idle_partitions():
    assert count_blocks(full_blocks=19.5, n_shards=1000, partitions=4000) == 20
    assert count_blocks(full_blocks=2.0, n_shards=100, partitions=1000) == 10
    assert count_blocks(full_blocks=0.01, n_shards=1, partitions=200) == 1


def test_fewer_than_k_rows_and_empty_input(spark):
    vectors = quantize(
        spark.sql(
            "VALUES (1, array(2.0)), (2, array(-3.0)) AS vectors(vec_id, embedding)"
        ),
        scale=1,
    )
    hits_df = top_k(vectors.where("vec_id = 1"), vectors, k=5, exclude_own_id=False)
    assert sorted(map(tuple, hits_df.collect())) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert (
        top_k(vectors, vectors.limit(0), k=5).collect()
        == top_k(vectors.limit(0), vectors, k=5).collect()
        == []
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, medium_folder), expected)
