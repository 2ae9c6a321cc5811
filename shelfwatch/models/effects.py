"""Estimate store and product effects on the in-stock share, to compare stores with different assortments fairly.

The model is ``share = mean + store effect + product effect``, fitted by least squares with an L2 penalty of 1 on the
effects. Given the store effects, a product's effect is the sum of its pairs' residuals divided by ``n_pairs + 1``.
Substituting this leaves one equation per store. The conjugate gradient method solves that system in a few passes
over the products, and only per-store values are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
)

from shelfwatch.periods import TimeWindow
from shelfwatch.plans import outages
from shelfwatch.plans.availability import available_share
from shelfwatch.plans.catalogue import PAIR, PRODUCT, STORE
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# The solver stops once the residual norm falls to this fraction of its initial value.
TOLERANCE = 1e-11


def estimate_store_product_effects(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the in-stock share of each store and product in the assortment, adjusted for its product or store mix."""
    in_stock_share = available_share("out_micros", window.micros).alias("share")
    return compute_adjusted_shares(
        outages.sum_pair_outage_time(tables, window).select(*PAIR, in_stock_share)
    )


def compute_adjusted_shares(pairs: DataFrame) -> DataFrame:
    """Return the mean share plus the fitted effect for each store and product, given each pair's ``share``."""
    pairs = materialize(pairs)
    n_pairs = count("*").alias("n_pairs")
    total = F.sum("share").alias("total")
    stores = sorted(pairs.groupBy(STORE).agg(n_pairs, total).collect())
    store_ids = np.array([store[STORE] for store in stores], dtype=np.int64)
    pair_counts = np.array([store.n_pairs for store in stores])
    totals = np.array([store.total for store in stores])
    mean = float(totals.sum() / max(pair_counts.sum(), 1))

    pairs = pairs.withColumn(
        "slot", (array_position(lit(store_ids), col(STORE)) - 1).cast("int")
    )
    products = pairs.groupBy(PRODUCT).agg(
        n_pairs,
        sort_array(collect_list("slot")).alias("slots"),
        F.sum(col("share") - mean).alias("excess"),
    )
    store_effects = _solve_store_effects(
        products, pair_counts, totals - mean * pair_counts
    )

    def build_report(
        df: DataFrame, kind: str, id_col: str, effect: Column
    ) -> DataFrame:
        entity_cols = [lit(kind).alias("entity_kind"), col(id_col).alias("entity_id")]
        return df.select(
            *entity_cols, "n_pairs", (mean + effect).alias("adjusted_share")
        )

    product_effect = (col("excess") - _sum_over_stores(store_effects)) / (
        col("n_pairs") + 1
    )
    store_report = build_report(
        pairs.groupBy(STORE, "slot").agg(n_pairs),
        "store",
        STORE,
        get(lit(store_effects), col("slot")),
    )
    return store_report.union(
        build_report(products, "product", PRODUCT, product_effect)
    )


def _sum_over_stores(values: np.ndarray) -> Column:
    """Sum a per-store vector over the store indices in each row's ``slots``."""
    return aggregate(
        "slots", lit(0.0), lambda acc, store_index: acc + get(lit(values), store_index)
    )


def _solve_store_effects(
    products: DataFrame, pair_counts: np.ndarray, store_excess: np.ndarray
) -> np.ndarray:
    # Group products carried by the same set of stores, since they have identical coefficients in the system.
    product_groups = products.groupBy("slots", "n_pairs").agg(
        count("*").alias("n_products"), F.sum("excess").alias("excess")
    )
    product_groups = materialize(product_groups)

    def sum_product_contributions(amount: Column) -> np.ndarray:
        contributions = product_groups.withColumn(
            "part", amount / (col("n_pairs") + 1)
        ).select(explode("slots"), "part")
        return np.array(
            [
                total
                for _, total in sorted(
                    contributions.groupBy("col").sum("part").collect()
                )
            ]
        )

    def matvec(effects: np.ndarray) -> np.ndarray:
        return (pair_counts + 1) * effects - sum_product_contributions(
            col("n_products") * _sum_over_stores(effects)
        )

    return _solve_conjugate_gradient(
        matvec,
        store_excess - sum_product_contributions(col("excess")),
        scale=pair_counts + 1,
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its approximate diagonal ``scale``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > initial_norm_sq * TOLERANCE**2:
        mapped_direction = matvec(direction)
        step = norm_sq / (direction @ mapped_direction)
        solution = solution + step * direction
        residual = residual - step * mapped_direction
        norm_sq, prev_norm_sq = residual @ (residual / scale), norm_sq
        direction = residual / scale + norm_sq / prev_norm_sq * direction
    return solution
