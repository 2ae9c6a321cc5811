"""Test source mixing against hand-computed targets and plain Python Pareto sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfwatch.llm import mixing
from shelfwatch.llm.mixing import cyclic_weights, plan_mix, source_targets
from shelfwatch.llm.queries import plan_standard_mix
from shelfwatch.llm.support.tasks import uniform
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    words_of,
)

WEIGHTS = {"hot": 2, "rare": 3, None: 1.1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "rare", None, "unlisted"], [12, 1, 3, 1], k=4000)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def plan(docs) -> mixing.MixPlan:
    return plan_mix(docs, WEIGHTS, total_share=0.8, seed=3)


@pytest.mark.parametrize(
    ("total_share", "expected"),
    [
        (0.5, [20, 20, 10, 0]),
        (1.0, [20, 40, 40, 0]),
        (0.16, [10, 4, 2, 0]),
        (9.0, [20, 40, 120, 0]),
    ],
)
def test_redistributes_shortfall_of_capped_sources(total_share, expected):
    sizes = {"a": 10, "b": 20, None: 60, "d": 10}
    weights = {"a": 5, "b": 2, None: 1, "absent": 7}
    assert list(
        source_targets(sizes, weights, total_share, max_epochs=2).values()
    ) == pytest.approx(expected)


def test_samples_lowest_pareto_ranks_with_total_closest_to_target(docs, plan):
    draws_df = docs.select("doc_id", uniform(lit(3), "doc_id", "text").alias("draw"))
    rows = plan.allocate(docs).join(draws_df, "doc_id").collect()
    assert {row.copies for row in rows if row.source == "rare"} == {2}
    assert {row.copies for row in rows if row.source == "unlisted"} == {0}
    for source, full_epochs in {"hot": 0, None: 1}.items():
        quota, source_rows = plan.quotas[source], [
            row for row in rows if row.source == source and row.size
        ]
        probs = {row: min(1, quota.scale * row.size) for row in source_rows}
        ranked = sorted(
            source_rows,
            key=lambda row: row.draw / (1 - row.draw) * (1 - probs[row]) / probs[row],
        )
        remainder = quota.target - full_epochs * sum(row.size for row in source_rows)
        n_sampled = np.abs(
            np.cumsum([0, *(row.size for row in ranked)]) - remainder
        ).argmin()
        assert [row.copies for row in ranked] == [full_epochs + 1] * n_sampled + [
            full_epochs
        ] * (len(source_rows) - n_sampled)
        assert sum(probs[row] * row.size for row in source_rows) == pytest.approx(
            remainder, rel=0.001
        )


def test_sampling_rate_follows_preference_weights(spark):
    docs = create_documents_df(
        spark, [(doc_id, "one two", None, "a") for doc_id in range(6000)]
    )
    weighted_df = docs.withColumn(
        "liking", lit([1.0, 3.0, 100.0, 0.0, math.nan, None])[col("doc_id") % 6]
    )
    mixed_df = plan_mix(
        weighted_df, {"a": 1}, total_share=1.8 / 6, preference="liking"
    ).mix(weighted_df)
    sample_counts = Counter(
        doc_id % 6 for (doc_id,) in mixed_df.select("doc_id").collect()
    )
    assert sample_counts.total() == 1800
    assert dict(sample_counts) == pytest.approx({0: 200, 1: 600, 2: 1000}, abs=35)


def test_allocation_is_independent_of_partitioning(docs, plan):
    repartitioned_df = docs.repartition(5)
    assert to_sorted_tuples(
        plan_mix(repartitioned_df, WEIGHTS, total_share=0.8, seed=3).allocate(
            repartitioned_df
        )
    ) == to_sorted_tuples(plan.allocate(docs))


def test_edge_case_rows(odd_docs):
    assert cyclic_weights(odd_docs, [5, 2, 1]) == {"a": 5, "b": 2, "é": 1, None: 5}
    plan = plan_standard_mix(odd_docs)
    allocated = plan.allocate(odd_docs).collect()
    expected = [
        (doc_id, len(words_of(text)), 1 if source == "é" else 2)
        for doc_id, text, _, source in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.copies) for row in allocated
    ) == to_sorted_tuples(expected)
    assert sum({row.source: row.target for row in allocated}.values()) == 1.5 * sum(
        row.size for row in allocated
    )
    assert to_sorted_tuples(plan.mix(odd_docs)) == to_sorted_tuples(
        odd_docs.union(odd_docs.where("source IS DISTINCT FROM 'é'"))
    )


def test_empty_input(no_docs):
    plan = plan_standard_mix(no_docs)
    assert (
        plan.quotas,
        plan.allocate(no_docs).collect(),
        plan.mix(no_docs).collect(),
    ) == ({}, [], [])


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        cyclic_weights(odd_docs, [1])


@pytest.mark.parametrize(("total_share", "copies"), [(1.4, 1), (1.6, 2)])
def test_duplicate_rows_are_sampled_together_without_python_udfs(
    spark, total_share, copies
):
    docs = create_documents_df(spark, [(1, "ten words " * 5, None, "a")] * 100)
    allocated_df = plan_mix(docs, {"a": 1}, total_share).allocate(docs)
    assert {row.copies for row in allocated_df.collect()} == {copies}
    assert "Python" not in allocated_df._jdf.queryExecution().executedPlan().toString()
