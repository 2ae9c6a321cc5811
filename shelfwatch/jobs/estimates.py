"""Estimation jobs that also store their underlying samples and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from shelfwatch.operators.sampling import exact_sample
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import catalogue, estimates
from shelfwatch.plans.availability import AvailabilityCalculator
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

SAMPLE_PERCENT = 5
MIN_SAMPLE = 100


def sample_size(n_products: int) -> int:
    """Return ``SAMPLE_PERCENT`` percent of ``n_products``, rounded up.

    The result is raised to at least ``MIN_SAMPLE``, then capped at ``n_products``.
    """
    return min(n_products, max(MIN_SAMPLE, (n_products * SAMPLE_PERCENT + 99) // 100))


def estimate_network_availability(
    tables: Tables, window: TimeWindow, output: str, seed: int = 0
) -> DataFrame:
    """Estimate the mean availability score from a random product sample, overwriting ``output`` with its scores.

    Each sampled product is scored on its full history. Events of unsampled products are never sorted.
    """
    products = materialize(catalogue.get_assortment_products(tables))
    n_products = products.count()
    sample = materialize(exact_sample(products, PRODUCT, sample_size(n_products), seed))
    scores = (
        AvailabilityCalculator(tables.for_products(sample), window.whole())
        .scores()
        .select(PRODUCT, "psb")
    )
    return (
        SnapshotTable(tables.spark, output)
        .replace(scores, window=str(window), n_products=n_products, seed=seed)
        .groupBy(lit(n_products).cast("bigint").alias("n_products"))
        .agg(count("*").alias("n_sampled"), avg("psb").alias("mean_psb"))
    )


def estimate_products_flagged(tables: Tables, output: str) -> DataFrame:
    """Write daily per-store summaries to ``output`` and roll them up to estimate the number of flagged products."""
    summaries = SnapshotTable(tables.spark, output).replace(
        estimates.build_daily_flag_summaries(tables)
    )
    return estimates.roll_up_flag_summaries(summaries)
