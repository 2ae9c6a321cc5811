"""Scorecards that compare providers, stores and weeks across several metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, min_by, struct

from shelfwatch.functions.clock import WEEK, seconds
from shelfwatch.functions.columns import fill_null
from shelfwatch.periods import PERIOD, TimeWindow
from shelfwatch.plans import catalogue, sale_share, supply
from shelfwatch.plans.availability import AvailabilityCalculator, available_share
from shelfwatch.plans.catalogue import PAIR, PRODUCT, PROVIDER, STORE
from shelfwatch.sources.tables import Tables


def provider_scorecard(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each provider's fill rate and the mean availability of the product-store pairs it supplies."""
    delivery_metrics = (
        supply.get_due_order_lines(tables, window)
        .groupBy(PROVIDER)
        .agg(
            count("*").alias("n_lines"),
            count_if(supply.is_short()).alias("n_short"),
            supply.fill_rate().alias("supply"),
        )
    )
    mean_availability = available_share(F.sum("lost_micros"), window.micros, count("*"))
    availability_metrics = (
        tables.product_items.select(PROVIDER, *PAIR)
        .distinct()
        .join(AvailabilityCalculator(tables, window.whole()).lost_time(), PAIR)
        .groupBy(PROVIDER)
        .agg(count("*").alias("n_pairs"), mean_availability.alias("mean_availability"))
    )
    return (
        tables.providers.select(col("id").alias(PROVIDER))
        .join(delivery_metrics, PROVIDER, "left")
        .join(availability_metrics, PROVIDER, "left")
        .fillna(0, ["n_lines", "n_short", "n_pairs"])
    )


def store_scorecard(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each store's weekly availability, on-sale share and tick share, averaged over its own assortment."""
    weeks = window.by(WEEK)
    n_products = count("*")
    sale_seconds = seconds(fill_null(F.sum("sale_micros"), 0))
    return (
        AvailabilityCalculator(tables, weeks)
        .lost_time()
        .join(
            sale_share.aggregate_pair_totals(
                sale_share.aggregate_item_totals(tables, weeks)
            ),
            [*PAIR, PERIOD],
            "left",
        )
        .groupBy(STORE, weeks.first_day().alias("week_start"))
        .agg(
            n_products.alias("n_products"),
            available_share(F.sum("lost_micros"), weeks.micros, n_products).alias(
                "mean_availability"
            ),
            (100 * sale_seconds / (n_products * WEEK.total_seconds())).alias(
                "mean_sale_share"
            ),
            (
                avg(
                    sale_share.tick_share_basis_points(
                        fill_null("n_ab", 0), weeks.micros
                    )
                )
                / 100
            ).alias("mean_ab_share"),
        )
    )


def availability_weekly_drops(
    tables: Tables, window: TimeWindow, min_drop: float = 5.0
) -> DataFrame:
    """Find weeks where a product's score fell by at least ``min_drop``, and the store whose lost time rose most."""
    weeks = window.by(WEEK)
    n_stores = catalogue.active_store_count(tables)
    weekly_scores = (
        AvailabilityCalculator(tables, weeks)
        .lost_time()
        .withColumn(
            "lost_before",
            lag("lost_micros").over(Window.partitionBy(*PAIR).orderBy(PERIOD)),
        )
        .where(col(PERIOD) > 0)
        .groupBy(PRODUCT, PERIOD)
        .agg(
            F.sum("lost_micros").alias("lost_micros"),
            F.sum("lost_before").alias("lost_before"),
            min_by(STORE, struct(col("lost_before") - col("lost_micros"), STORE)).alias(
                "worst_storepoint"
            ),
        )
        .withColumn("psb", available_share("lost_micros", weeks.micros, n_stores))
        .withColumn(
            "previous_psb", available_share("lost_before", weeks.micros, n_stores)
        )
    )
    # Round so that floating-point error does not exclude a drop exactly at the threshold.
    drops = weekly_scores.where(
        F.round(col("previous_psb") - col("psb"), 6) >= min_drop
    )
    return drops.join(
        supply.aggregate_supply_by_period(tables, weeks), [PRODUCT, PERIOD], "left"
    ).select(
        PRODUCT,
        weeks.first_day().alias("week_start"),
        "psb",
        "previous_psb",
        "supply",
        "worst_storepoint",
    )
