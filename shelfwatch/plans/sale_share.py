"""On-sale share: the percentage of a window a product was on sale, minus the time a monitor flagged it out of stock.

The report uses the sale history without cleaning it. Duplicate and overlapping intervals are summed, reversed ones
contribute negative durations, and intervals are clamped to hour-truncated window bounds. :func:`sale_share_merged`
merges overlaps instead, to avoid double counting.

Shares are rounded to two decimals at three points: the tick share per store, the on-sale share per product, and
their difference. They are represented as integer basis points, so that ties are rounded exactly.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from shelfwatch.functions.clock import (
    MICROSECOND,
    WEEK,
    interval_lit,
    start_of_hour,
    micros_between,
    timestamp_lit,
    seconds,
)
from shelfwatch.functions.columns import ColumnOrName, is_true, fill_null
from shelfwatch.functions.numbers import rounded_div, to_big_decimal, decimal_sum
from shelfwatch.operators import intervals
from shelfwatch.operators.intervals import END, START
from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans import catalogue
from shelfwatch.plans.catalogue import ITEM, PAIR, PRODUCT, PROVIDER
from shelfwatch.sources.tables import Tables

INPUTS = (
    "products",
    "product_items",
    "store_points",
    "providers",
    "provider_products",
    "sale_history",
    "oos_ticks",
)

# Sampling interval of the monitor: the duration that one tick represents.
TICK = timedelta(minutes=15)


def is_flagged() -> Column:
    """Return whether either out-of-stock flag is set on a tick."""
    return is_true("ab") | is_true("instant")


def _get_active_providers(tables: Tables) -> DataFrame:
    return tables.providers.where("isactive").select(col("id").alias(PROVIDER))


def get_eligible_items(tables: Tables) -> DataFrame:
    """Return the items eligible for the on-sale share (sellable, with an active provider) and their pair keys."""
    return (
        catalogue.get_sellable_items(tables)
        .join(_get_active_providers(tables), PROVIDER, "left_semi")
        .select(ITEM, *PAIR)
    )


def get_eligible_sales(tables: Tables) -> DataFrame:
    """Return the sale intervals of eligible items, with their product and store keys."""
    return catalogue.join_items(tables.sale_history, get_eligible_items(tables), tables)


def clamp_sales(
    sales: DataFrame, window_start: Column, window_end: Column
) -> DataFrame:
    """Clamp sale intervals to a window, adding ``new_start``, ``new_end`` and the duration ``sale_micros``.

    A bound outside the window is replaced by the window bound, truncated to the hour. The exception is an interval
    that starts before the window and ends exactly at the window end, which keeps its start. ``sale_micros`` is null
    for intervals that still extend outside the window; these are not counted.
    """
    start, end = col(START), col(END)
    should_clamp_start = (start < window_start) & ~is_true(
        (end <= window_start) | (end == window_end)
    )
    should_clamp_end = (start < window_end) & ~is_true(end <= window_end)
    new_start = when(should_clamp_start, start_of_hour(window_start)).otherwise(start)
    new_end = when(should_clamp_end, start_of_hour(window_end)).otherwise(end)
    is_within_window = (col("new_start") >= window_start) & (
        col("new_end") <= window_end
    )
    clamped = sales.withColumns({"new_start": new_start, "new_end": new_end})
    return clamped.withColumn(
        "sale_micros", when(is_within_window, micros_between("new_start", "new_end"))
    )


def _sales_by_period(sales: DataFrame, periods: Periods) -> DataFrame:
    """Explode sale intervals into one clamped row per period in which they are counted."""
    start, end = col(START), col(END)
    window_start = timestamp_lit(periods.window.start)
    window_end = timestamp_lit(periods.window.end)
    # Intervals may be reversed. Compare each bound separately to allow predicate pushdown.
    may_overlap = ((start >= window_start) | (end >= window_start) | end.isNull()) & (
        (start <= window_end) | (end <= window_end)
    )
    candidate_periods = periods.each_between(
        periods.index(least(start, end) - interval_lit(MICROSECOND)),
        greatest(periods.index(start), periods.index(end)),
    )
    exploded = sales.where(may_overlap).withColumn(PERIOD, candidate_periods)
    return clamp_sales(exploded, periods.start(), periods.end()).where(
        col("sale_micros").isNotNull()
    )


def _ticks_by_period(ticks: DataFrame, periods: Periods) -> DataFrame:
    return ticks.where(periods.window.contains("date_tick")).withColumn(
        PERIOD, periods.index("date_tick")
    )


def _total_sale_time() -> Column:
    return decimal_sum("sale_micros").alias("sale_micros")


def _tick_counts() -> list[Column]:
    return [
        count("date_tick").alias("n_ticks"),
        *[count_if(flag).alias(f"n_{flag}") for flag in ("ab", "instant")],
    ]


def aggregate_item_totals(tables: Tables, periods: Periods) -> DataFrame:
    """Aggregate ``sale_micros`` (null if ineligible) and tick counts per known item and period, with pair keys.

    Both logs go through a single aggregation, so streaming inputs are supported.
    """
    sales = _sales_by_period(tables.sale_history, periods)
    ticks = _ticks_by_period(tables.oos_ticks, periods)
    totals = (
        sales.unionByName(ticks, allowMissingColumns=True)
        .groupBy(ITEM, PERIOD)
        .agg(_total_sale_time(), *_tick_counts())
    )
    providers = _get_active_providers(tables).withColumn("is_supplied", lit(True))
    items = catalogue.get_items_with_status(tables).join(providers, PROVIDER, "left")
    is_eligible = (col("is_sellable") & col("is_supplied")).alias("is_eligible")
    totals = catalogue.join_items(
        totals, items.select(ITEM, *PAIR, is_eligible), tables
    )
    eligible_micros = when(col("is_eligible"), col("sale_micros")).alias("sale_micros")
    return totals.select(ITEM, *PAIR, PERIOD, eligible_micros, "n_ticks", "n_ab")


def aggregate_pair_totals(item_totals: DataFrame) -> DataFrame:
    """Sum the output of :func:`aggregate_item_totals` by product, store and period."""
    sum_exprs = [F.sum(name).alias(name) for name in ("sale_micros", "n_ticks", "n_ab")]
    return item_totals.groupBy(*PAIR, PERIOD).agg(*sum_exprs)


def tick_share_basis_points(n_ticks: ColumnOrName, period_micros: int) -> Column:
    """Convert a tick count to a share of ``period_micros``, in integer basis points."""
    return rounded_div(
        to_big_decimal(n_ticks) * (10_000 * (TICK // MICROSECOND)), lit(period_micros)
    )


def compute_network_shares(
    item_totals: DataFrame, products: DataFrame, tables: Tables, periods: Periods
) -> DataFrame:
    """Compute shares per product and period from :func:`aggregate_item_totals`, averaged over the active stores.

    ``pv_ab`` is the on-sale share. ``ab_share`` is the share of time in which the product was only offered from
    the hub. ``pv`` is their difference, floored at zero, and is null for a product without ticks.
    """
    product_totals = (
        aggregate_pair_totals(item_totals)
        .groupBy(PRODUCT, PERIOD)
        .agg(
            F.sum("sale_micros").alias("sale_micros"),
            F.sum(
                when(
                    col("n_ticks") > 0, tick_share_basis_points("n_ab", periods.micros)
                )
            ).alias("ab_hundredths"),
        )
    )
    n_stores = col("network_size")
    sale_share_bps = rounded_div(
        fill_null("sale_micros", 0) * 10_000, to_big_decimal(n_stores) * periods.micros
    )
    net_share_bps = rounded_div(
        sale_share_bps * n_stores - col("ab_hundredths"), n_stores
    )
    return (
        products.select(PRODUCT, periods.each().alias(PERIOD))
        .join(product_totals, [PRODUCT, PERIOD], "left")
        .withColumn("network_size", catalogue.active_store_count(tables))
        .select(
            PRODUCT,
            PERIOD,
            (sale_share_bps / 100).alias("pv_ab"),
            (col("ab_hundredths") / 100 / n_stores).alias("ab_share"),
            when(net_share_bps < 0, 0.0).otherwise(net_share_bps / 100).alias("pv"),
        )
    )


def _compute_assortment_shares(tables: Tables, periods: Periods) -> DataFrame:
    return compute_network_shares(
        aggregate_item_totals(tables, periods),
        catalogue.get_assortment_product_ids(tables),
        tables,
        periods,
    )


def sale_share_report(
    tables: Tables, window: TimeWindow, product_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the shares ``pv_ab`` and ``pv`` per assortment product, optionally filtered to ``product_ids``."""
    if product_ids is not None:
        tables = tables.replace(
            products=tables.products.where(col("id").isin(list(product_ids)))
        )
    shares = catalogue.with_product_names(
        _compute_assortment_shares(tables, window.whole()), tables
    )
    return shares.select(PRODUCT, "name_product", "pv_ab", "pv")


def sale_share_weekly(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the report's shares per week, treating each week as an independent window."""
    weeks = window.by(WEEK)
    return _compute_assortment_shares(tables, weeks).select(
        PRODUCT, weeks.first_day().alias("week_start"), "pv_ab", "pv"
    )


def sale_share_network(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return ``pv_ab`` and ``ab_share`` per assortment product. Their difference is the report's ``pv``."""
    return _compute_assortment_shares(tables, window.whole()).select(
        PRODUCT, "pv_ab", "ab_share"
    )


def sale_interval_clamp(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the original and clamped bounds of every eligible sale interval, and whether it is counted."""
    clamped = clamp_sales(
        get_eligible_sales(tables),
        timestamp_lit(window.start),
        timestamp_lit(window.end),
    )
    is_counted = col("sale_micros").isNotNull().alias("is_counted")
    return clamped.select(ITEM, *PAIR, START, END, "new_start", "new_end", is_counted)


def sale_interval_seconds(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the clamped bounds and duration of each eligible sale interval counted in the window."""
    sales = _sales_by_period(get_eligible_sales(tables), window.whole())
    return sales.select(
        ITEM,
        *PAIR,
        "new_start",
        "new_end",
        seconds("sale_micros").alias("sale_seconds"),
    )


def sale_share_by_store(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the total sale time per assortment pair and its unrounded percentage of the window."""
    item_totals = (
        _sales_by_period(tables.sale_history, window.whole())
        .groupBy(ITEM)
        .agg(_total_sale_time())
    )
    pair_totals = catalogue.sum_over_items(
        item_totals, get_eligible_items(tables), tables, PAIR
    )
    sale_seconds = seconds(fill_null("sale_micros", 0))
    pairs = catalogue.get_assortment_pairs(tables).join(pair_totals, PAIR, "left")
    return pairs.select(
        *PAIR,
        sale_seconds.alias("sale_seconds"),
        (100 * sale_seconds / window.seconds).alias("sale_share"),
    )


def tick_share_by_store(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each flag's percentage of the window and their sum, per product-store pair with ticks in the window."""
    item_totals = (
        tables.oos_ticks.where(window.contains("date_tick"))
        .groupBy(ITEM)
        .agg(*_tick_counts())
    )
    ab_bps = tick_share_basis_points("n_ab", window.micros)
    instant_bps = tick_share_basis_points("n_instant", window.micros)
    return catalogue.sum_over_items(
        item_totals, catalogue.get_known_items(tables), tables, PAIR
    ).select(
        *PAIR,
        "n_ticks",
        (ab_bps / 100).alias("ab_share"),
        (instant_bps / 100).alias("instant_share"),
        ((ab_bps + instant_bps) / 100).alias("total_share"),
    )


def merge_sale_intervals(tables: Tables, window: TimeWindow) -> DataFrame:
    """Clip eligible sale intervals to the window and merge them into continuous intervals per product-store pair."""
    return intervals.merge(
        intervals.clip_to_window(get_eligible_sales(tables), window), PAIR
    )


def sale_share_merged(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the on-sale share per assortment pair, merging overlaps so that it stays between 0 and 100."""
    intervals_by_pair = merge_sale_intervals(tables, window).groupBy(*PAIR)
    totals = intervals_by_pair.agg(
        count("*").alias("n_spells"), intervals.total_length().alias("covered_micros")
    )
    covered_seconds = seconds(fill_null("covered_micros", 0))
    return (
        catalogue.get_assortment_pairs(tables)
        .join(totals, PAIR, "left")
        .select(
            *PAIR,
            fill_null("n_spells", 0).alias("n_spells"),
            covered_seconds.alias("covered_seconds"),
            (100 * covered_seconds / window.seconds).alias("sale_share"),
        )
    )
