"""Approximate reports built on mergeable sketches, for large groups such as a whole store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from shelfwatch.functions.clock import day_of, seconds, start_of_week
from shelfwatch.operators import intervals
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import catalogue, outages, sale_share
from shelfwatch.plans.catalogue import ITEM, PRODUCT, STORE
from shelfwatch.sources.tables import Tables

PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000

# An item is a heavy hitter if it reaches both this share and this count of its store's daily events.
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_MIN_EVENTS = 10
# With this many counters, a count is overestimated by at most 0.09% of all events, so at most 110 items reach 1%.
MAX_TRACKED_ITEMS = 3_000
MAX_HEAVY_HITTERS = 110

# 2**14 HyperLogLog registers use at most 16 KB and estimate distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_outage_quantiles(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each store's outage count and approximate median, 90th and 99th percentile outage duration."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        seconds(intervals.length()), probabilities, QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(PERCENTILES)
    ]
    return (
        outages.get_store_episodes(tables, window)
        .groupBy(STORE)
        .agg(count("*").alias("n_episodes"), *quantile_cols)
    )


def approx_busiest_items(tables: Tables) -> DataFrame:
    """Return the heavy-hitter items per store and day (e.g. bags or a stuck scanner), with approximate event counts."""
    events = catalogue.join_items(
        tables.stock_history, catalogue.get_item_pairs(tables), tables
    )
    top_items = call_function(
        "approx_top_k", col(ITEM), lit(MAX_HEAVY_HITTERS), lit(MAX_TRACKED_ITEMS)
    )
    item_events = col("count")
    return (
        events.groupBy(STORE, day_of("date_event").alias("event_day"))
        .agg(count("*").alias("store_events"), top_items.alias("busiest"))
        .select("event_day", STORE, "store_events", inline("busiest"))
        .where(
            (item_events / col("store_events") >= HEAVY_HITTER_SHARE)
            & (item_events >= HEAVY_HITTER_MIN_EVENTS)
        )
        .select(
            col("item").alias(ITEM),
            "event_day",
            STORE,
            "store_events",
            item_events.alias("item_events"),
        )
    )


def build_daily_flag_summaries(tables: Tables) -> DataFrame:
    """Aggregate flagged ticks per store and day into a count and a bounded-size HLL sketch of their ``products``."""
    flagged_ticks = tables.oos_ticks.where(sale_share.is_flagged())
    item_counts = flagged_ticks.groupBy(
        ITEM, day_of("date_tick").alias("tick_day")
    ).count()
    return (
        catalogue.join_items(item_counts, catalogue.get_item_pairs(tables), tables)
        .groupBy(STORE, "tick_day")
        .agg(
            F.sum("count").alias("n_ticks"),
            hll_sketch_agg(PRODUCT, DISTINCT_SKETCH_BITS).alias("products"),
        )
    )


def roll_up_flag_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to each store's flagged ticks and approximate distinct products per day, week and month."""
    starts = {
        "day": col("tick_day"),
        "week": start_of_week("tick_day"),
        "month": trunc("tick_day", "month"),
    }
    periods = [
        struct(lit(grain).alias("period_kind"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        summaries.select(STORE, "n_ticks", "products", inline(array(*periods)))
        .groupBy(STORE, "period_kind", "period_start")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            hll_sketch_estimate(hll_union_agg("products")).alias("n_products"),
        )
    )
