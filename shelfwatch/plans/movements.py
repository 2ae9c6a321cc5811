"""Stock movements and demand, derived from level changes in the store event log.

Each item has its own timeline, ordered by timestamp and then id. Events with a null level are skipped.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lead,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from shelfwatch.functions.clock import (
    DAY,
    day_of,
    interval_lit,
    micros_between,
    timestamp_lit,
    seconds,
    start_of_week,
)
from shelfwatch.functions.columns import fill_null
from shelfwatch.functions.numbers import to_big_decimal
from shelfwatch.operators.partitions import repartition_by_row_count
from shelfwatch.operators.timeline import Timeline, previous_non_null
from shelfwatch.periods import PERIOD, RUN_LAG, Periods, TimeWindow
from shelfwatch.plans import catalogue, correction, outages, supply
from shelfwatch.plans.catalogue import ITEM, PAIR, PRODUCT
from shelfwatch.plans.stock_logs import LEVEL
from shelfwatch.sources.tables import Tables

# Event type codes in the store event log.
SALE = 1
RECEIPT = 2
WRITE_OFF = 3

# A day's sales reflect demand only if the product was in stock for at least this fraction of the day.
MIN_IN_STOCK_FRACTION = 0.5
# Exponential smoothing factor: the weight of the most recent day in the demand rate.
SMOOTHING = 0.2


def compute_level_changes(
    tables: Tables, until: datetime | None = None, segment: str | None = None
) -> DataFrame:
    """Return store events with a non-null level, adding the item's ``previous_level`` and the ``change`` from it.

    For ``segment``, see :meth:`Timeline.rows`.
    """
    events = tables.stock_history.where(col(LEVEL).isNotNull())
    if until is not None:
        events = events.where(col("date_event") < timestamp_lit(until))
    lagged = (
        Timeline.of(events, [ITEM], ["date_event", "id"])
        .scan(previous_level=previous_non_null(LEVEL))
        .rows(segment)
    )
    return lagged.withColumn(
        "change", fill_null(col(LEVEL).cast("bigint") - col("previous_level"), 0)
    )


def _sum_movements(event_type: int, amount: Column) -> Column:
    return F.sum(
        when((col("id_type") == event_type) & (amount > 0), amount).otherwise(0)
    )


def units_sold() -> Column:
    """Sum the level decreases over a group's sale events."""
    return _sum_movements(SALE, -col("change")).alias("units_sold")


def units_received() -> Column:
    """Sum the level increases over a group's receipt events."""
    return _sum_movements(RECEIPT, col("change")).alias("units_received")


def units_written_off() -> Column:
    """Sum the level decreases over a group's write-off events."""
    return _sum_movements(WRITE_OFF, -col("change")).alias("units_written_off")


def aggregate_outflow(
    tables: Tables, periods: Periods, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``units_sold`` and ``units_written_off`` by product, store or both, for each period with events."""
    # Keep one partial sum per segment for skewed items, since the items are aggregated afterwards anyway.
    item_totals = (
        compute_level_changes(tables, until=periods.window.end, segment="segment")
        .where(periods.window.contains("date_event"))
        .groupBy(ITEM, "segment", periods.index("date_event").alias(PERIOD))
        .agg(units_sold(), units_written_off())
        .drop("segment")
    )
    return catalogue.sum_over_items(
        item_totals, catalogue.get_item_pairs(tables), tables, [*keys, PERIOD]
    )


def stock_movement_summary(tables: Tables) -> DataFrame:
    """Return the units sold, received and written off per product, for each calendar week with events."""
    tables.check(["stock_history", "product_items"])
    item_totals = (
        compute_level_changes(tables)
        .groupBy(ITEM, start_of_week("date_event").alias("week_start"))
        .agg(
            count("*").alias("n_events"),
            units_sold(),
            units_received(),
            units_written_off(),
            F.sum("change").alias("net_change"),
        )
    )
    return catalogue.sum_over_items(
        item_totals, catalogue.get_item_pairs(tables), tables, [PRODUCT, "week_start"]
    )


def lost_demand_estimate(tables: Tables, window: TimeWindow) -> DataFrame:
    """Estimate each assortment pair's lost unit sales during outages from its in-stock sales rate."""
    sold = fill_null("units_sold", 0)
    out_seconds = seconds("out_micros")
    lost_units = try_divide(
        sold * out_seconds, seconds(window.micros - col("out_micros"))
    )
    return (
        outages.sum_pair_outage_time(tables, window)
        .join(aggregate_outflow(tables, window.whole(), PAIR), PAIR, "left")
        .select(
            *PAIR,
            sold.alias("units_sold"),
            out_seconds.alias("out_seconds"),
            lost_units.alias("lost_units"),
        )
    )


def smoothed_demand_rate(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each assortment pair's exponentially smoothed daily demand at the end of the window.

    Daily sales are scaled up to a full day in stock, and days that were mostly out of stock are skipped.

    The rate is a weighted sum in which an observation's weight decays once per later observation. Days without sales
    contribute zero, so only days with sales or outages need a row.
    """
    days = window.by(DAY)
    sales = (
        aggregate_outflow(tables, days, PAIR)
        .where(col("units_sold") > 0)
        .drop("units_written_off")
    )
    outage_time = outages.sum_outage_time(tables, days, PAIR).withColumn(
        "out_micros", col("out_micros").cast("bigint")
    )
    # Add one marker row with a null period for each assortment pair.
    facts = sales.unionByName(outage_time, allowMissingColumns=True).unionByName(
        catalogue.get_assortment_pairs(tables), allowMissingColumns=True
    )
    in_stock_fraction = (days.micros - fill_null("out_micros", 0)) / days.micros
    is_skipped = in_stock_fraction < MIN_IN_STOCK_FRACTION
    later_days_window = (
        Window.partitionBy(*PAIR)
        .orderBy(desc(PERIOD))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed = col("observed")
    age = col("age")
    n_days = col("n_days")
    decayed = observed * F.pow(1 - SMOOTHING, age)
    pair_stats = (
        repartition_by_row_count(
            facts, PAIR, tables.row_count("product_items") * days.count
        )
        .groupBy(*PAIR, PERIOD)
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("out_micros").alias("out_micros"),
        )
        .withColumn(
            "age",
            days.count - 1 - col(PERIOD) - count_if(is_skipped).over(later_days_window),
        )
        .withColumn(
            "observed", when(~is_skipped, col("units_sold") / in_stock_fraction)
        )
        .withColumn("age", when(observed.isNotNull(), age))
        .groupBy(*PAIR)
        .agg(
            bool_or(col(PERIOD).isNull()).alias("is_listed"),
            (days.count - count_if(is_skipped)).alias("n_days"),
            F.sum(decayed).alias("all_faded"),
            max_by(decayed, age).alias("oldest_faded"),
            F.max(age).alias("age"),
            count(observed).alias("n_selling_days"),
            F.min(observed).alias("lowest"),
            F.max(observed).alias("highest"),
        )
        .where("is_listed")
    )
    # The first observation initializes the rate, so its weight before decay is 1.
    first_decayed = when(age == n_days - 1, col("oldest_faded"))
    rate = SMOOTHING * fill_null("all_faded", 0) + (1 - SMOOTHING) * fill_null(
        first_decayed, 0
    )
    # Clamp the rate to the observed range to guard against rounding error.
    rate = least(
        greatest(rate, when(col("n_selling_days") == n_days, col("lowest"))), "highest"
    )
    return pair_stats.select(
        *PAIR, "n_days", when(n_days > 0, rate).alias("demand_rate")
    )


def stock_cover_vs_shelf_life(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each assortment pair's days of cover at its mean stock level, flagged if above the usable shelf life."""
    # Each level change applies from its event to the window end, so the area under the level curve is a simple sum.
    level_delta = greatest(LEVEL, lit(0)) - greatest("previous_level", lit(0))
    remaining_micros = micros_between(
        greatest("date_event", timestamp_lit(window.start)), timestamp_lit(window.end)
    )
    item_totals = (
        compute_level_changes(tables, until=window.end)
        .withColumn("change", when(window.contains("date_event"), col("change")))
        .groupBy(ITEM)
        .agg(
            F.sum(to_big_decimal(level_delta) * remaining_micros).alias("area"),
            units_sold(),
        )
    )
    mean_level = fill_null("area", 0).cast("double") / window.micros
    sold = fill_null("units_sold", 0)
    cover_days = try_divide(window.length / DAY * mean_level, sold)
    usable_days = correction.USABLE_SHARE * col("shelf_days")
    return (
        catalogue.get_assortment_pairs(tables)
        .join(
            catalogue.sum_over_items(
                item_totals, catalogue.get_item_pairs(tables), tables, PAIR
            ),
            PAIR,
            "left",
        )
        .join(correction.get_min_shelf_life(tables), PRODUCT, "left")
        .select(
            *PAIR,
            mean_level.alias("mean_level"),
            sold.alias("units_sold"),
            cover_days.alias("cover_days"),
            usable_days.alias("usable_days"),
            (cover_days > usable_days).alias("at_risk"),
        )
    )


def compute_daily_levels(
    events: DataFrame, key: str, days: Periods, n_events: int = 0, n_keys: int = 0
) -> DataFrame:
    """Return the ``closing_level`` and ``last_event`` per ``key`` for every day from its first event onwards.

    The ``n_events`` and ``lowest_level`` columns cover only that day's events; days without events forward-fill the
    last level. The ``n_events`` and ``n_keys`` arguments are size estimates used only for partitioning. The result is
    partitioned by ``key``.
    """
    # All events before the window map to period -1, so a key has at most one row per day plus one.
    bucketed = events.where(
        col(LEVEL).isNotNull() & (col("date_event") < timestamp_lit(days.window.end))
    ).select(
        key, "date_event", "id", LEVEL, days.index("date_event").alias("active_day")
    )
    # Pre-aggregate each day per input partition, so a hot key's events are not all shuffled to one task.
    salted_keys = [key, "active_day", "input_part"]
    partial_aggs = (
        repartition_by_row_count(
            bucketed.withColumn("input_part", spark_partition_id()),
            salted_keys,
            n_events,
        )
        .groupBy(*salted_keys)
        .agg(
            F.max(struct("date_event", "id", LEVEL)).alias("last"),
            F.min(LEVEL).alias("lowest_level"),
            count("*").alias("n_events"),
        )
    )
    active_days = (
        repartition_by_row_count(partial_aggs, [key], n_keys * days.count)
        .groupBy(key, "active_day")
        .agg(
            F.max("last").alias("last"),
            F.min("lowest_level").alias("lowest_level"),
            F.sum("n_events").alias("n_events"),
        )
    )
    next_active_day = lead("active_day", default=days.count).over(
        Window.partitionBy(key).orderBy("active_day")
    )
    is_active = col(PERIOD) == col("active_day")
    return (
        active_days.withColumn("next_active_day", next_active_day)
        .withColumn(
            PERIOD, days.each_between(col("active_day"), col("next_active_day") - 1)
        )
        .select(
            key,
            PERIOD,
            col("last")[LEVEL].alias("closing_level"),
            col("last.date_event").alias("last_event"),
            when(is_active, col("n_events")).otherwise(0).alias("n_events"),
            when(is_active, col("lowest_level")).alias("lowest_level"),
        )
    )


def compute_daily_item_levels(tables: Tables, days: Periods) -> DataFrame:
    """Apply :func:`compute_daily_levels` to the items in the store event log."""
    sizing_tables = ["stock_history", "product_items"]
    tables.count_rows(sizing_tables)
    return compute_daily_levels(
        tables.stock_history, ITEM, days, *map(tables.row_count, sizing_tables)
    )


def daily_stock_snapshot(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each item's closing stock for every day of the window, forward-filled from its first event onwards."""
    days = window.by(DAY)
    levels = catalogue.join_items(
        compute_daily_item_levels(tables, days),
        catalogue.get_item_pairs(tables),
        tables,
    )
    return levels.select(
        ITEM,
        days.first_day().alias("stock_day"),
        *PAIR,
        "closing_level",
        "last_event",
        "n_events",
    )


def compute_weekly_measures(tables: Tables, run_dates: Sequence[date]) -> DataFrame:
    """Compute a substitute for the upstream ``weekly_dataset`` from the movements in each run's week.

    The upstream report doesn't publish its formulas, so this library defines its own. ``rpr`` is a product's units
    sold across the network. ``pwo_total`` is the units written off as a percentage of weekly volume, which is the
    greater of hub receipts and store outflow. It is null if there were no movements.

    The default correction thresholds are calibrated to the upstream scales. On these measures they exclude only
    products that write off over 10% of their volume, and whether 200 units is high or low depends on network size.
    Use :func:`~shelfwatch.plans.correction.calibrate_rule` to derive thresholds that exclude a chosen share instead.
    """
    weeks = correction.get_run_weeks(run_dates)
    sold = fill_null("units_sold", 0)
    written_off = fill_null("units_written_off", 0)
    volumes = aggregate_outflow(tables, weeks, [PRODUCT]).join(
        supply.aggregate_supply_by_period(tables, weeks), [PRODUCT, PERIOD], "full"
    )
    measures = catalogue.filter_known_products(volumes, tables).select(
        PRODUCT,
        day_of(weeks.end() + interval_lit(RUN_LAG)).alias("run_date"),
        sold.cast("double").alias("rpr"),
        try_divide(100 * written_off, greatest("delivered", sold + written_off)).alias(
            "pwo_total"
        ),
    )
    return measures.where(col("run_date").isin(list(run_dates)))
