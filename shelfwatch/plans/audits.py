"""Data quality audits for records that the metrics silently drop, fill with defaults or duplicate."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from shelfwatch.functions.clock import day_of, micros_between, timestamp_lit, seconds
from shelfwatch.functions.columns import is_true, fill_null
from shelfwatch.functions.numbers import decimal_sum
from shelfwatch.operators.intervals import END, START
from shelfwatch.operators.joins import asof_join
from shelfwatch.operators.timeline import Timeline, max_before
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import catalogue, sale_share, stock_logs
from shelfwatch.plans.catalogue import ITEM, PAIR, PRODUCT, STORE
from shelfwatch.plans.stock_logs import LEVEL, PLACE
from shelfwatch.sources.tables import Tables

STALE_AFTER = timedelta(days=14)


def fanout_audit(tables: Tables) -> DataFrame:
    """Find assortment pairs whose lost time is overcounted due to join fan-out from multiple store or hub quanta."""
    store_counts = (
        catalogue.store_unit_quantum(tables)
        .groupBy(*PAIR)
        .agg(
            count("*").alias("store_rows"),
            (F.min("quantum") < F.max("quantum")).alias("mixed_quanta"),
        )
    )
    hub_counts = (
        catalogue.hub_unit_quantum(tables)
        .groupBy(PRODUCT)
        .agg(count("*").alias("hub_rows"))
    )
    return (
        catalogue.get_assortment_pairs(tables)
        .join(store_counts, PAIR, "left")
        .join(hub_counts, PRODUCT, "left")
        .fillna(1, ["store_rows", "hub_rows"])
        .withColumn("multiplier", col("store_rows") * col("hub_rows"))
        .where(col("multiplier") > 1)
        .select(
            *PAIR,
            "store_rows",
            "hub_rows",
            "multiplier",
            is_true("mixed_quanta").alias("mixed_quanta")
        )
    )


def late_event_audit(tables: Tables) -> DataFrame:
    """Find events in either log dated before an earlier-recorded event at the same location, with their lateness."""
    timeline = Timeline.of(stock_logs.get_all_events(tables), PLACE, ["id"])
    late_events = (
        timeline.scan(latest=max_before("date_event"))
        .rows()
        .where(col("latest") > col("date_event"))
    )
    late_seconds = seconds(micros_between("date_event", "latest")).alias("late_seconds")
    return late_events.select(
        stock_logs.log_name().alias("log_name"),
        "id",
        *PLACE,
        "date_event",
        late_seconds
    )


def assortment_hub_coverage(tables: Tables, window: TimeWindow) -> DataFrame:
    """Classify products that are in the assortment or had hub outages. ``hub_only`` products appear in no score."""
    hub_outages = (
        stock_logs.hub_oos_intervals(tables, window)
        .groupBy(PRODUCT)
        .agg(count("*").alias("n_hub_intervals"), F.max(END).alias("last_end"))
    )
    coverage = (
        when(col("n_stores").isNull(), "hub_only")
        .when(col("n_hub_intervals").isNull(), "assortment_only")
        .otherwise("both")
    )
    return (
        catalogue.get_assortment_products(tables)
        .join(hub_outages, PRODUCT, "full")
        .select(
            PRODUCT,
            coverage.alias("coverage"),
            "n_stores",
            "n_hub_intervals",
            "last_end",
        )
        .fillna(0, ["n_stores", "n_hub_intervals"])
    )


def stale_stock_pairs(
    tables: Tables, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Find assortment pairs with missing or stale stock history, along with their last recorded stock level."""
    latest_per_item = (
        tables.stock_history.where(col("date_event") < timestamp_lit(as_of))
        .groupBy(ITEM)
        .agg(F.max(struct("date_event", "id", LEVEL)).alias("last"))
    )
    latest_per_item = catalogue.join_items(
        latest_per_item, catalogue.get_item_pairs(tables), tables
    )
    last_event = col("last.date_event")
    last_level = col("last")[LEVEL]
    stale_pairs = (
        catalogue.get_assortment_pairs(tables)
        .join(
            latest_per_item.groupBy(*PAIR).agg(F.max("last").alias("last")),
            PAIR,
            "left",
        )
        .where(~is_true(last_event >= timestamp_lit(as_of - stale_after)))
    )
    finding = (
        when(last_event.isNull(), "no_history")
        .when(last_level.isNull(), "unknown_level")
        .when(last_level < col("quantum"), "stale_out")
        .otherwise("stale_in")
    )
    return catalogue.with_pair_quantum(stale_pairs, tables).select(
        *PAIR,
        last_event.alias("last_event"),
        last_level.alias("last_level"),
        finding.alias("finding")
    )


def sale_clamp_audit(tables: Tables, window: TimeWindow) -> DataFrame:
    """Compare the sale duration reported by the on-sale share with the actual duration in the window, per store."""
    start = timestamp_lit(window.start)
    end = timestamp_lit(window.end)
    reported = col("sale_micros")
    actual = greatest(micros_between(greatest(START, start), least(END, end)), lit(0))
    outcome = (
        when(reported.isNull() & (actual == 0), "outside")
        .when(reported.isNull(), "lost")
        .when(reported < 0, "negative")
        .when(reported < actual, "shortened")
        .otherwise("exact")
    )
    return (
        sale_share.clamp_sales(sale_share.get_eligible_sales(tables), start, end)
        .groupBy(STORE, outcome.alias("outcome"))
        .agg(
            count("*").alias("n_rows"),
            seconds(decimal_sum(fill_null(reported, 0))).alias("reported_seconds"),
            seconds(decimal_sum(actual)).alias("actual_seconds"),
        )
    )


def tick_stock_reconciliation(tables: Tables) -> DataFrame:
    """Count monitor ticks by store, day and the item's logged stock state (out, in or unknown) at tick time."""
    tables.check(
        ["oos_ticks", "stock_history", "products", "product_items", "store_points"]
    )
    ticks = tables.oos_ticks.groupBy(ITEM, col("date_tick").alias("at")).agg(
        count("*").alias("n_ticks"),
        count_if(sale_share.is_flagged()).alias("n_flagged"),
    )
    events = tables.stock_history.select(
        ITEM, col("date_event").alias("at"), "id", LEVEL
    )
    counts = [F.sum(name).alias(name) for name in ("n_ticks", "n_flagged")]
    ticks_by_level = (
        asof_join(ticks, events, [ITEM], "at")
        .groupBy(
            ITEM, day_of("at").alias("tick_day"), col("latest")[LEVEL].alias(LEVEL)
        )
        .agg(*counts)
    )
    is_oos = stock_logs.is_out()
    log_state = (
        when(is_oos, "out").when(~is_oos, "in").otherwise("unknown").alias("log_state")
    )
    items = catalogue.with_item_quantum(catalogue.get_item_pairs(tables), tables)
    return (
        catalogue.join_items(ticks_by_level, items, tables)
        .groupBy(STORE, "tick_day", log_state)
        .agg(*counts)
    )
