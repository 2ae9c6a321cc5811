"""Inventory reports: FIFO ageing of store lots and allocation of hub stock to stores.

As in :mod:`~shelfwatch.plans.movements`, events are ordered by timestamp and then id, and those with a null level are
skipped. Negative levels are clamped to 0.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit, struct, when

from shelfwatch.functions.clock import DAY, WEEK, micros_between, timestamp_lit
from shelfwatch.functions.columns import ColumnOrName, column, fill_null
from shelfwatch.functions.numbers import to_big_decimal
from shelfwatch.operators.apportionment import apportion
from shelfwatch.operators.queues import match_fifo
from shelfwatch.operators.timeline import Timeline, previous_non_null
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import catalogue, correction, movements
from shelfwatch.plans.catalogue import ITEM, OFFER, PAIR, PRODUCT, STORE
from shelfwatch.plans.stock_logs import LEVEL, LOG_ENTITY_KEYS
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize


def match_lot_withdrawals(tables: Tables) -> DataFrame:
    """Return the ``units`` that each withdrawal (``fall``) took from each ``lot``, matched per item in FIFO order.

    The initial level and every level increase each open a lot. The ``lot`` and ``fall`` structs hold their event's
    ``id``, ``date_event``, ``id_type`` and ``change``. Every lot has a row; unmatched lots have a null ``fall``.
    """
    events = tables.stock_history.where(col(LEVEL).isNotNull())
    timeline = Timeline.of(events, [ITEM], ["date_event", "id"]).scan(
        previous_level=previous_non_null(LEVEL)
    )
    changes = timeline.with_columns(
        change=_units_in_stock(LEVEL) - _units_in_stock("previous_level")
    )
    matched = match_fifo(changes, "change", ["id", "date_event", "id_type", "change"])
    return matched.withColumnsRenamed({"deposit": "lot", "withdrawal": "fall"})


def stock_lot_ageing(tables: Tables) -> DataFrame:
    """Return one row per lot of a known item, with its ``units``, their breakdown by outcome and its depletion time.

    Withdrawals other than sales and write-offs, such as recounts, account for any remainder. A sale counts towards
    ``units_sold_expired`` if the lot is older than the product's minimum shelf life; the column is null if the
    product has no shelf life.
    """
    tables.check(["stock_history", "product_items", "storage_conditions"])
    shelf_micros = (
        to_big_decimal(F.round(col("shelf_days") * DAY.total_seconds())) * 1_000_000
    )
    items = catalogue.get_item_pairs(tables).join(
        correction.get_min_shelf_life(tables), PRODUCT, "left"
    )
    shelf_lives = materialize(items.select(ITEM, shelf_micros.alias("shelf_micros")))

    def sum_units_if(condition: Column) -> Column:
        return F.sum(when(condition, col("units")).otherwise(0))

    lot, withdrawal = col("lot"), col("fall")
    is_sale = withdrawal.id_type == movements.SALE
    units_left = F.max(lot.change) - F.sum("units")
    is_expired = micros_between(lot.date_event, withdrawal.date_event) > col(
        "shelf_micros"
    )
    return (
        catalogue.join_items(match_lot_withdrawals(tables), shelf_lives, tables)
        .groupBy(lot.id.alias("id"), ITEM, lot.date_event.alias("opened_at"))
        .agg(
            F.max(lot.change).alias("units"),
            sum_units_if(is_sale).alias("units_sold"),
            sum_units_if(withdrawal.id_type == movements.WRITE_OFF).alias(
                "units_written_off"
            ),
            units_left.alias("units_left"),
            when(units_left == 0, F.max(withdrawal.date_event)).alias("emptied_at"),
            when(count("shelf_micros") > 0, sum_units_if(is_sale & is_expired)).alias(
                "units_sold_expired"
            ),
        )
    )


def hub_stock_allocation(
    tables: Tables, window: TimeWindow, cover_days: float = WEEK / DAY
) -> DataFrame:
    """Return each assortment pair's ``need`` at the end of the window and the hub stock ``allocated`` to it.

    A store's target stock is its smoothed demand over ``cover_days``, or over the usable shelf life if that is shorter.
    Its need is the shortfall against that target. If hub stock cannot cover all stores, it is allocated pro rata.
    """
    tables.check([*catalogue.INPUTS, *LOG_ENTITY_KEYS, "storage_conditions"])
    stock = _units_in_stock(col("latest")[LEVEL])
    item_stocks = _get_latest_events(tables.stock_history, ITEM, window.end).select(
        ITEM, stock.alias("store_stock")
    )
    latest_offer_events = _get_latest_events(tables.hub_history, OFFER, window.end)
    hub_stocks = (
        catalogue.join_offers(
            latest_offer_events, catalogue.get_offer_products(tables), tables
        )
        .groupBy(PRODUCT)
        .agg(F.max("latest").alias("latest"))
    )
    target_days = least(correction.USABLE_SHARE * col("shelf_days"), lit(cover_days))
    # Round before taking the ceiling, so floating-point error cannot add a unit to a whole-number target.
    target_stock = ceil(F.round(target_days * fill_null("demand_rate", 0), 6))
    on_hand = fill_null("store_stock", 0)
    requirements = (
        movements.smoothed_demand_rate(tables, window)
        .join(
            catalogue.sum_over_items(
                item_stocks, catalogue.get_item_pairs(tables), tables, PAIR
            ),
            PAIR,
            "left",
        )
        .join(hub_stocks, PRODUCT, "left")
        .join(correction.get_min_shelf_life(tables), PRODUCT, "left")
        .select(*PAIR, on_hand, stock, greatest(target_stock - on_hand, lit(0)))
        .toDF(*PAIR, "store_stock", "hub_stock", "need")
    )
    return apportion(
        requirements,
        [PRODUCT],
        "need",
        "hub_stock",
        precedence=[STORE],
        result="allocated",
    )


def _units_in_stock(level: ColumnOrName) -> Column:
    """Convert a level to units in stock, treating negative and null levels as 0."""
    return greatest(column(level), lit(0)).cast("bigint")


def _get_latest_events(events: DataFrame, key: str, until: datetime) -> DataFrame:
    """Return each key's ``latest`` event with a non-null level before ``until``, as a struct that sorts in event order."""
    valid_events = events.where(
        col(LEVEL).isNotNull() & (col("date_event") < timestamp_lit(until))
    )
    return valid_events.groupBy(key).agg(
        F.max(struct("date_event", "id", LEVEL)).alias("latest")
    )
