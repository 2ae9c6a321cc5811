"""Test ranked search against brute-force scoring and measure the pruning gained from term-pair bounds."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import duckdb
import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm import queries
from shelfwatch.llm.lexical_index import LexicalIndex
from shelfwatch.llm.pair_bounds import TermPostings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

IMPACTS = st.lists(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 9]), min_size=6, max_size=6),
    min_size=1,
    max_size=60,
)


def count_terms(text: str | None) -> Counter:
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    docs = [
        (doc_id, terms, terms.total())
        for doc_id, text, *_ in rows
        if doc_id and (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms, _ in docs for term in terms)
    total_length = sum(length for *_, length in docs)

    def score(query: Counter, terms: Counter, length: int) -> int:
        length_norm = 10 + 90 * length * len(docs) // total_length
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            for term in query.keys() & terms.keys()
        )

    hits = []
    for query_id, query in (
        (query_id, count_terms(text)) for query_id, text in query_rows
    ):
        top_docs = sorted((-score(query, *doc), doc_id) for doc_id, *doc in docs)[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, start=1)
            if neg_score
        ]
    return hits


def build_posting_lists(impacts: np.ndarray) -> tuple[TermPostings, list[int], dict]:
    """Return postings (descending doc IDs), all terms and adjacent-term intersections for a document-term matrix."""
    terms, rows = np.nonzero(impacts.T)
    postings = TermPostings(-np.arange(len(impacts)), terms, rows, impacts[rows, terms])
    query = range(impacts.shape[1])
    return (
        postings,
        list(query),
        {pair: postings.intersect(*pair, head_length=3) for pair in pairwise(query)},
    )


@given(IMPACTS, st.integers(1, 5))
def test_upper_bounds_and_top_k_are_correct_with_ties_and_any_pair_subset(matrix, k):
    impacts = np.array([*matrix, *np.eye(6, dtype=int)])
    postings, query, pairs = build_posting_lists(impacts)
    expected = sorted(
        (-score, -row) for row, score in enumerate(impacts.sum(axis=1)) if score
    )[:k]
    for pair_subset in (pairs, dict(list(pairs.items())[1::3]), {}):
        for i, (bound, loose_bound) in enumerate(
            zip(postings.headroom(query, pair_subset), postings.headroom(query, {}))
        ):
            assert impacts[:, i:].sum(axis=1).max() <= bound <= loose_bound
        assert [
            (-score, doc_id)
            for doc_id, score in zip(
                *postings.search(query, pair_subset, k), strict=True
            )
        ] == expected


def test_pair_bounds_prune_more_than_per_term_bounds(monkeypatch):
    rng = np.random.default_rng(0)
    term_probs = np.geomspace(0.002, 0.5, 16)
    impacts = (rng.random((20_000, 16)) < term_probs) * (
        -100 * np.log(term_probs) * rng.beta(3, 6, (20_000, 16)) + 1
    )
    postings, query, pairs = build_posting_lists(impacts.astype(np.int64))
    read_counts = []
    traverse = postings.traverse
    probe = postings.probe
    doc_freqs = np.count_nonzero(impacts, axis=0)
    monkeypatch.setattr(
        postings,
        "traverse",
        lambda term, scores: read_counts.append(doc_freqs[term])
        or traverse(term, scores),
    )
    monkeypatch.setattr(
        postings,
        "probe",
        lambda term, rows: read_counts.append(len(rows)) or probe(term, rows),
    )

    baseline_hits = postings.search(query, {}, 10)
    baseline_reads = sum(read_counts)
    assert np.array_equal(postings.search(query, pairs, 10), baseline_hits)
    assert postings.headroom(query, pairs)[0] < 0.75 * postings.headroom(query, {})[0]
    assert sum(read_counts) - baseline_reads < 0.9 * baseline_reads


def test_edge_case_documents_and_queries_across_shards_and_blocks(
    strained_spark, output
):
    rng, spark = random.Random(0), strained_spark
    rows = make_edge_case_rows() + [
        (10 + n, generate_text(rng, rng.choice([3, 30, 300]), "south").title())
        for n in range(60)
    ]
    rows += [(100 + n, "Tie_tie ÇO-ço") for n in range(9)]
    query_rows = [(n, generate_text(rng, 12, "south")) for n in range(8)] + [
        (20 + n, row[1]) for n, row in enumerate(make_edge_case_rows())
    ]
    query_rows += [
        (None, "TIE ço"),
        (50, "ÇO 12"),
        (50, "ÇO 12"),
        (51, "unheard"),
        (52, "?!"),
    ]
    queries_df = with_conflicting_columns(
        spark.createDataFrame(query_rows, "query_id long, text string")
    )
    index = LexicalIndex(spark, output, block_terms=4000)
    index.write(
        with_conflicting_columns(create_documents_df(spark, rows)).repartition(2),
        shard_bytes=5000,
    )

    expected = to_sorted_tuples(brute_force_search(rows, query_rows, 4))
    assert to_sorted_tuples(index.search(queries_df, k=4)) == expected
    assert (
        to_sorted_tuples(
            index.write_pairs(queries_df.where("query_id % 2 = 0")).search(
                queries_df, k=4
            )
        )
        == expected
    )
    assert index.search(queries_df.limit(0), k=4).collect() == []


def test_empty_index_returns_no_results(spark, no_docs, output):
    queries_df = spark.sql("SELECT 1 AS query_id, 'any two' AS text")
    assert (
        LexicalIndex(spark, output)
        .write(no_docs)
        .write_pairs(queries_df)
        .search(queries_df, k=1)
        .collect()
        == []
    )


def test_benchmark_matches_query_matches_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BENCHMARK_MATCHES_SQL).to_arrow_table()
    assert_same_rows(queries.benchmark_matches(spark, medium_folder), expected)
