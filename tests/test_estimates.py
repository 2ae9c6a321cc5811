"""Tests that compare approximate results with exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from shelfwatch import Tables
from shelfwatch.functions.clock import timestamp_lit
from shelfwatch.jobs.estimates import (
    estimate_network_availability,
    estimate_products_flagged,
    sample_size,
)
from shelfwatch.plans import estimates
from shelfwatch.reporting_calendar import REPORT_WINDOW
from shelfwatch.sources.stored import SnapshotTable
from tests.compare import assert_same_rows, run_reference_query
from tests.networks import Network, day


def test_quantile_rank_error_is_within_one_percent(spark, medium_folder):
    episodes = run_reference_query(medium_folder, "store_outage_episodes").to_pandas()
    rows = estimates.approx_outage_quantiles(
        Tables.from_folder(spark, medium_folder), REPORT_WINDOW
    ).collect()
    assert {row.id_storepoint: row.n_episodes for row in rows} == dict(
        episodes.id_storepoint.value_counts()
    )
    for row in rows:
        durations = episodes.out_seconds[episodes.id_storepoint == row.id_storepoint]
        for quantile, estimate in {
            0.5: row.p50_seconds,
            0.9: row.p90_seconds,
            0.99: row.p99_seconds,
        }.items():
            assert (durations < estimate).sum() <= (quantile + 0.01) * len(
                durations
            ) + 1
            assert (durations <= estimate).sum() >= (quantile - 0.01) * len(
                durations
            ) - 1


def test_busiest_items_are_exact_within_sketch_capacity(spark, medium_folder):
    busiest_df = estimates.approx_busiest_items(
        Tables.from_folder(spark, medium_folder)
    )
    assert_same_rows(
        busiest_df, run_reference_query(medium_folder, "exact_busiest_items")
    )


@pytest.fixture
def huge_store(spark, messy) -> Tables:
    """Return tables with 50,000 products in one store, far exceeding sketch capacity."""
    items_df = spark.range(50_000).select(
        "id", col("id").alias("id_product"), lit(1).alias("id_storepoint")
    )
    return messy.replace(product_items=items_df)


def test_busiest_items_stay_within_error_bound_at_high_cardinality(spark, huge_store):
    bucket = col("id") * 7_919 % 100_000
    item = (
        when(bucket < 30_000, 1)
        .when(bucket < 31_000, 2)
        .when(bucket < 31_790, 3)
        .otherwise(bucket % 49_000 + 4)
    )
    events_df = spark.range(100_000).select(
        item.alias("id_productitem"), timestamp_lit(day(1)).alias("date_event")
    )
    rows = estimates.approx_busiest_items(
        huge_store.replace(stock_history=events_df)
    ).collect()
    assert {row.id_productitem: row.item_events for row in rows} == pytest.approx(
        {1: 30_000, 2: 1_000}, abs=200
    )


def test_flagged_products_per_period_are_close_to_exact_counts(
    messy, messy_folder, output
):
    expected = run_reference_query(messy_folder, "exact_products_flagged")
    rows = sorted(estimate_products_flagged(messy, output).collect())
    for row, expected_row in zip(
        rows, sorted(tuple(row.values()) for row in expected.to_pylist()), strict=True
    ):
        *key_and_ticks, n_products = expected_row
        assert list(row[:4]) == key_and_ticks
        assert row.n_products == pytest.approx(n_products, rel=0.05, abs=3)


def test_flagged_products_are_deduplicated_across_days_at_high_cardinality(
    spark, huge_store, output
):
    ticks_df = spark.range(120_000).select(
        (col("id") % 50_000).alias("id_productitem"),
        when(col("id") < 30_000, timestamp_lit(day(1)))
        .otherwise(timestamp_lit(day(2)))
        .alias("date_tick"),
        lit(True).alias("ab"),
        lit(False).alias("instant"),
    )
    rows = sorted(
        estimate_products_flagged(
            huge_store.replace(oos_ticks=ticks_df), output
        ).collect()
    )
    assert [row.n_products for row in rows] == pytest.approx(
        [30_000, 50_000, 50_000, 50_000], rel=0.05
    )
    assert (
        SnapshotTable(spark, output).read().agg(F.max(length("products"))).first()[0]
        < 17_000
    )


def test_sample_size_scales_with_population():
    assert [sample_size(n) for n in (0, 40, 100, 2_000, 2_001, 10**12)] == [
        0,
        40,
        100,
        100,
        101,
        5 * 10**10,
    ]


def test_availability_estimate_is_mean_of_exact_sampled_scores(
    spark, medium_folder, output
):
    exact_scores = (
        run_reference_query(medium_folder, "availability_score")
        .to_pandas()
        .set_index("id_product")
        .psb
    )
    tables = Tables.from_folder(spark, medium_folder)
    (estimate,) = estimate_network_availability(tables, REPORT_WINDOW, output).collect()
    sampled_scores = dict(SnapshotTable(spark, output).read().collect())
    assert sampled_scores == pytest.approx(dict(exact_scores[list(sampled_scores)]))
    assert tuple(estimate) == (
        len(exact_scores),
        100,
        pytest.approx(np.mean(list(sampled_scores.values()))),
    )
    assert (
        abs(estimate.mean_psb - exact_scores.mean())
        <= 5 * exact_scores.std(ddof=0) / 10
    )


def test_empty_assortment_returns_no_estimate(spark, tmp_path, output):
    tables = Tables.from_folder(spark, Network().write(tmp_path / "input"))
    assert estimate_network_availability(tables, REPORT_WINDOW, output).collect() == []
