"""Test the models on held-out data, against exact solutions, and for leakage of future data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shelfwatch import Tables
from shelfwatch.functions.clock import timestamp_lit
from shelfwatch.models import demand, effects, queries, stockout_risk, supply_shortfall
from shelfwatch.plans import correction, movements
from shelfwatch.reporting_calendar import (
    FORECAST_START,
    HELD_OUT_ORDERS_START,
    REPORT_WINDOW,
    RUN_DATE,
)
from shelfwatch.sources.stored import SnapshotTable
from tests.compare import assert_same_rows, run_reference_query
from tests.networks import Network, day


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def perturb_stock_levels_from(tables: Tables, cutoff: datetime) -> Tables:
    level = (
        when(col("date_event") < timestamp_lit(cutoff), col("instock_count"))
        .otherwise(col("id") % 7)
        .cast("int")
    )
    logs = {
        name: getattr(tables, name).withColumn("instock_count", level)
        for name in ("stock_history", "hub_history")
    }
    return tables.replace(**logs)


def test_stockout_risk_meets_auc_threshold_on_held_out_days(
    spark, medium_folder, output
):
    scored_df = queries.stockout_risk_model(spark, medium_folder, output=output)
    assert_same_rows(
        scored_df.drop("risk"), run_reference_query(medium_folder, "stockout_outcomes")
    )
    scored_pdf = scored_df.toPandas()
    metadata = SnapshotTable(spark, f"{output}/predictions").notes()
    assert scored_pdf.risk.between(0, 1).all()
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.ran_out.mean(), rel=0.25)
    assert metadata["auc"] == pytest.approx(
        compute_roc_auc(scored_pdf.ran_out, scored_pdf.risk), abs=0.005
    )
    assert metadata["auc"] > 0.8
    rescored_df = stockout_risk.predict(
        Tables.from_folder(spark, medium_folder), REPORT_WINDOW, output
    )
    assert_same_rows(
        rescored_df, scored_df.where("stock_day = '2024-03-03'").drop("ran_out")
    )


def test_stockout_risk_has_no_future_data_leakage(messy, output):
    def train_and_score(tables: Tables) -> dict:
        scored_df = stockout_risk.train_and_evaluate(
            tables, REPORT_WINDOW, 7, output
        ).where("stock_day = '2024-02-26'")
        return dict(scored_df.select("id_productitem", "risk").collect())

    assert (
        train_and_score(perturb_stock_levels_from(messy, datetime(2024, 2, 27)))
        == pytest.approx(train_and_score(messy), abs=1e-9)
        != {}
    )


def test_shortfall_risk_meets_auc_threshold_on_held_out_order_lines(
    spark, medium_folder, output
):
    scored_df = queries.supply_shortfall_model(spark, medium_folder, output=output)
    assert_same_rows(
        scored_df.drop("risk"), run_reference_query(medium_folder, "shortfall_outcomes")
    )
    scored_pdf = scored_df.toPandas()
    assert compute_roc_auc(scored_pdf.is_short, scored_pdf.risk) > 0.66


def test_shortfall_risk_ignores_held_out_deliveries_and_handles_unknown_providers(
    messy, output
):
    def train_and_score(tables: Tables):
        return (
            supply_shortfall.train_and_evaluate(tables, HELD_OUT_ORDERS_START, output)
            .drop("is_short")
            .toArrow()
        )

    fact = when(
        col("date_due") < timestamp_lit(HELD_OUT_ORDERS_START), col("fact")
    ).otherwise(col("fact") * 0)
    scored = train_and_score(messy)
    assert_same_rows(
        train_and_score(
            messy.replace(supply_plan=messy.supply_plan.withColumn("fact", fact))
        ),
        scored,
    )
    assert scored["id_provider"].null_count > 0
    assert scored.to_pandas().risk.between(0, 1).all()
    schema = (
        "id_product bigint, id_provider bigint, date_due timestamp_ntz, ordered double"
    )
    cold_start_df = messy.spark.createDataFrame(
        [(-1, -1, datetime(2024, 4, 1), 10.0)], schema
    )
    assert 0 < supply_shortfall.predict(cold_start_df, output).first().risk < 1


def test_forecast_beats_seasonal_naive_baseline(spark, medium_folder, output):
    forecast = queries.demand_forecast(spark, medium_folder, output=output)
    actual = run_reference_query(medium_folder, "actual_demand")
    assert_same_rows(
        forecast.drop("forecast_units"), actual.drop_columns("week_before")
    )
    forecast = forecast.toPandas()
    actual = actual.to_pandas()
    error = (
        (np.log1p(forecast.forecast_units) - np.log1p(forecast.actual_units))
        .abs()
        .mean()
    )
    baseline_error = (
        (np.log1p(actual.week_before) - np.log1p(actual.actual_units)).abs().mean()
    )
    assert error < 0.9 * baseline_error
    expected = {
        "method": "regression",
        "n_examples": 7 * len(forecast),
        "error": error,
        "repeat_error": baseline_error,
    }
    assert SnapshotTable(spark, output).notes() == pytest.approx(expected)


def test_forecast_has_no_future_data_leakage_and_handles_products_without_history(
    messy, output
):
    def run_forecast(tables: Tables):
        return (
            demand.forecast_demand(tables, FORECAST_START, output)
            .drop("actual_units")
            .toArrow()
        )

    forecast = run_forecast(messy)
    assert_same_rows(
        run_forecast(perturb_stock_levels_from(messy, datetime(2024, 2, 26))), forecast
    )
    assert forecast.to_pandas().forecast_units.between(0, 1e6).all()


@pytest.mark.parametrize(
    ("history_days", "practice_weeks"), [(7, 0), (9, 1), (63 * 7, 62)]
)
def test_forecast_trains_on_every_week_with_prior_history(
    spark, tmp_path, output, history_days, practice_weeks
):
    network = Network()
    network.store_levels(
        network.stocked_product()[1],
        *[(-lag, lag**2 // 9) for lag in range(history_days, 0, -1)],
    )
    demand.forecast_demand(
        Tables.from_folder(spark, network.write(tmp_path / "input")),
        day(0).date(),
        output,
    )
    metadata = SnapshotTable(spark, output).notes()
    assert metadata["method"] == ("regression" if practice_weeks else "slow_mean")
    assert metadata["n_examples"] == 7 * practice_weeks


def test_exponentially_weighted_means_match_definition_over_long_history(spark):
    units = np.random.default_rng(0).poisson(2, 3000)
    rows = [
        (1, day_index - 3000, int(sold)) for day_index, sold in enumerate(units) if sold
    ]
    sales_df = spark.createDataFrame(
        rows, "id_product bigint, day int, units_sold bigint"
    )
    examples = (
        demand._build_examples(sales_df, sales_df.select("id_product").distinct(), 3000)
        .where("day % 7 = 0")
        .collect()
    )
    assert len(examples) == 429
    for example in examples:
        history = np.log1p(units[: 3000 + example.day])[::-1]
        for name, half_life in demand.HALF_LIVES.items():
            assert example[name] == pytest.approx(
                np.average(
                    history, weights=0.5 ** (np.arange(len(history)) / half_life)
                )
            )


def test_segments_are_compact_and_ordered_by_out_of_stock_share(
    spark, medium_folder, output
):
    daily_pdf = run_reference_query(medium_folder, "pair_out_time_by_day").to_pandas()
    weeks = pd.to_datetime(daily_pdf.stock_day).dt.isocalendar().week
    profiles = (
        (100 * daily_pdf.out_micros.astype(float) / 86_400e6)
        .groupby([daily_pdf.id_product, weeks])
        .mean()
        .unstack()
    )
    result_pdf = (
        queries.availability_segments(spark, medium_folder, output=output)
        .toPandas()
        .set_index("id_product")
    )
    assert dict(result_pdf.mean_out_share) == pytest.approx(dict(profiles.mean(axis=1)))

    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((profiles - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert dict(distances.idxmin(axis=1)) == dict(result_pdf.segment)
    assert (
        distances.min(axis=1).sum()
        < 0.25 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    assert centroids.mean(axis=1).is_monotonic_increasing
    stored_pdf = SnapshotTable(spark, output).read().orderBy("segment").toPandas()
    assert list(stored_pdf.n_products) == list(np.bincount(result_pdf.segment))
    np.testing.assert_allclose(np.stack(stored_pdf.mean_profile), centroids)


def test_effects_match_dense_least_squares_solution(spark):
    rng = np.random.default_rng(4)
    # Two groups of stores with no products in common, plus a store with a single product.
    assortment = {
        (int(p), int(rng.integers(5)) + 10 * (int(p) % 2))
        for p in rng.integers(60, size=220)
    } | {(99, -7)}
    pairs = [
        (product, store, float(rng.uniform(0, 100)))
        for product, store in sorted(assortment)
    ]
    entities = sorted(
        {("product", product) for product, _ in assortment}
        | {("store", store) for _, store in assortment}
    )
    design = np.array(
        [
            [entity in (("product", p), ("store", s)) for entity in entities]
            for p, s, _ in pairs
        ],
        float,
    )
    shares = np.array([share for _, _, share in pairs])
    solution = np.linalg.solve(
        design.T @ design + np.eye(len(entities)), design.T @ (shares - shares.mean())
    )

    pairs_df = spark.createDataFrame(
        pairs, "id_product bigint, id_storepoint bigint, share double"
    )
    rows = sorted(effects.compute_adjusted_shares(pairs_df).collect())
    assert [row[:2] for row in rows] == entities
    assert [row.n_pairs for row in rows] == list(design.sum(axis=0))
    np.testing.assert_allclose(
        [row.adjusted_share for row in rows], shares.mean() + solution, rtol=1e-8
    )


def test_weekly_measures_cover_products_eligible_and_ineligible_for_correction(
    spark, medium_folder
):
    tables = Tables.from_folder(spark, medium_folder)
    weekly_df = movements.compute_weekly_measures(tables, [RUN_DATE]).checkpoint()
    rule = correction.calibrate_rule(weekly_df)
    requests_df = correction.correction_requests(
        tables.replace(weekly_dataset=weekly_df), RUN_DATE, rule=rule
    )
    result_pdf = (
        requests_df.join(weekly_df, "id_product")
        .withColumn("passes", rule.applies())
        .toPandas()
    )
    assert 0.6 < result_pdf.passes.mean() < 0.8
    assert (result_pdf.k[~result_pdf.passes] == 1).all() and (
        result_pdf.k[result_pdf.passes] != 1
    ).mean() > 0.3


@pytest.mark.parametrize(
    ("query", "rows_without_products", "rows_with_one_product"),
    [
        (queries.demand_forecast, 0, 7),
        (queries.availability_segments, 0, 1),
        (queries.store_product_effects, 0, 2),
        (queries.correction_rule_tuning, 7, 7),
        (queries.stockout_risk_model, 0, 0),
        (queries.supply_shortfall_model, 0, 0),
    ],
)
def test_models_handle_empty_history(
    spark, tmp_path, query, rows_without_products, rows_with_one_product
):
    network = Network()
    assert (
        query(spark, network.write(tmp_path / "empty")).count() == rows_without_products
    )
    network.stocked_product()
    assert (
        len(query(spark, network.write(tmp_path / "new")).collect())
        == rows_with_one_product
    )
