"""Availability score: the percentage of network time a product was in stock at either its store or the hub.

Lost time for a product-store pair is the time its store and the hub are both out of stock. Three rules apply:

* A location with no logged out-of-stock interval in the window is *assumed* out of stock for the whole window if it
  has no history, or if its last event is at or before the window start and has a level below the quantum (null
  levels count as 0). For a pair with no store history, the hub's last event is also ignored.
* Every combination of store quantum and hub quantum is counted, so duplicate items multiply the lost time.
* Overlapping intervals at the same location are counted separately. Empty and reversed intervals contribute zero.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    struct,
    when,
)

from shelfwatch.functions.clock import DAY, timestamp_lit, seconds
from shelfwatch.functions.columns import ColumnOrName, is_true, fill_null
from shelfwatch.functions.numbers import to_big_decimal
from shelfwatch.operators import intervals
from shelfwatch.operators.intervals import END, START
from shelfwatch.operators.joins import OTHER_END, OTHER_START, overlap_join
from shelfwatch.operators.partitions import repartition_by_row_count
from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans import catalogue, stock_logs
from shelfwatch.plans.catalogue import PAIR, PRODUCT, STORE
from shelfwatch.plans.stock_logs import LEVEL, PLACE, is_at_hub
from shelfwatch.sources.tables import Tables

INPUTS = (*catalogue.INPUTS, "stock_history", "hub_history")

MOVING_MEAN_DAYS = 7


def available_share(
    lost_micros: ColumnOrName, period_micros: int, n_pairs: Column | int = 1
) -> Column:
    """Return available time as a percentage of ``n_pairs * period_micros``, without rounding or clamping."""
    return 100 * (
        1 - seconds(lost_micros) / seconds(to_big_decimal(lit(period_micros)) * n_pairs)
    )


def is_low() -> Column:
    """Check whether an event's stock level is below the quantum, treating a null level as 0."""
    return fill_null(LEVEL, 0) < col("quantum")


def place_key() -> Column:
    """Build a null-safe location join key. Wrapping it in a struct lets the hub's null store ID match."""
    return struct(*PLACE).alias("place")


class AvailabilityCalculator:
    """Compute the assortment's lost time for each period of a window. Logs are sorted once, on construction."""

    def __init__(self, tables: Tables, periods: Periods) -> None:
        self._tables = tables
        self._periods = periods
        start_idx = periods.index(START)
        end_idx = periods.index(END)
        # Only low stock levels and the time before a location's first event can contribute to lost time.
        may_lose_time = is_low() | stock_logs.is_first_event()

        def is_needed(place_window: WindowSpec) -> Column:
            # Other intervals are only needed to find last events, at period boundaries a late event crosses backward.
            late_min = F.min(when(end_idx < start_idx, end_idx))
            late_max = F.max(when(end_idx < start_idx, start_idx))
            overlaps_late_range = (
                late_min.over(place_window) < greatest(start_idx, end_idx)
            ) & (late_max.over(place_window) > least(start_idx, end_idx))
            return may_lose_time | overlaps_late_range

        timeline = stock_logs.build_timelines(
            stock_logs.get_assortment_events(tables, since=periods.window.start)
        )
        self._levels = stock_logs.build_level_intervals(
            timeline, keep=may_lose_time | (start_idx != end_idx), needed=is_needed
        )
        self._store_out = stock_logs.out_intervals(
            self._levels.where(~is_at_hub()), periods
        )
        self._hub_out = stock_logs.hub_out_intervals(
            self._levels.where(is_at_hub()), periods
        )

    def scores(self) -> DataFrame:
        """Return the availability score ``psb`` for each assortment product and period.

        Active stores that don't carry a product count as fully available.
        """
        lost_df = (
            self.lost_time(every_pair=False)
            .groupBy(PRODUCT, PERIOD)
            .agg(F.sum("lost_micros").alias("lost_micros"))
        )
        psb = available_share(
            "lost_micros",
            self._periods.micros,
            catalogue.active_store_count(self._tables),
        )
        return lost_df.select(PRODUCT, PERIOD, psb.alias("psb"))

    def lost_time(self, every_pair: bool = True) -> DataFrame:
        """Return ``lost_micros`` and its components for each assortment pair and period.

        Lost time is ``joint_micros * store_weight * hub_weight``, where the weights are out-of-stock quantum counts.
        ``store_basis`` and ``hub_basis`` hold each side's outage reason; see :func:`_outage_reason`.

        Product-level aggregations can disable ``every_pair``. Pairs that were clearly in stock are then omitted, and
        each product and period gets one row with a null store and zero lost time.
        """
        store, hub = col("store"), col("hub")
        store_weight = _outage_weight(store, store.has_history)
        hub_weight = _outage_weight(hub, store.has_history)
        # An assumed outage covers the whole period, so the overlap equals the other side's outage duration.
        joint_micros = (
            when(is_at_hub() | (store_weight * hub_weight == 0), 0)
            .when(store.is_logged & hub.is_logged, fill_null(store.shared_micros, 0))
            .when(store.is_logged, fill_null(store.own_micros, 0))
            .when(hub.is_logged, fill_null(hub.own_micros, 0))
            .otherwise(self._periods.micros)
        )
        return self._sides(every_pair).select(
            *PAIR,
            PERIOD,
            _outage_reason(store, store.has_history).alias("store_basis"),
            _outage_reason(hub, store.has_history & hub.has_history).alias("hub_basis"),
            store_weight.alias("store_weight"),
            hub_weight.alias("hub_weight"),
            joint_micros.alias("joint_micros"),
            (joint_micros * store_weight * hub_weight).alias("lost_micros"),
        )

    def count_reversed_intervals(self) -> dict[str, int]:
        """Count, per log, the assortment's out-of-stock intervals that end before they start (treated as empty)."""
        return {"store": self._census.store or 0, "hub": self._census.hub or 0}

    @cached_property
    def _census(self) -> Row:
        """Interval counts: reversed (``store``, ``hub``), max per product and period (``most``) and total (``all``)."""
        is_reversed = col(END) < col(START)
        counts = (
            count_if(is_reversed & ~is_at_hub()),
            count_if(is_reversed & is_at_hub()),
            count("*"),
        )
        outages = stock_logs.out_intervals(self._levels, self._periods)
        per_product = (
            outages.groupBy(PRODUCT, PERIOD)
            .agg(*counts)
            .toDF(PRODUCT, PERIOD, "store", "hub", "most")
        )
        totals = per_product.agg(
            F.sum("store"), F.sum("hub"), F.max("most"), F.sum("most")
        )
        return totals.toDF("store", "hub", "most", "all").first()

    def _most_places(self) -> int:
        return self._tables.row_count("product_items") + self._tables.row_count(
            "provider_products"
        )

    def _sides(self, every_pair: bool) -> DataFrame:
        """Build the ``store`` and ``hub`` structs of stock state and logged durations used by :meth:`lost_time`."""
        start = self._periods.start()
        end = self._periods.end()
        store_outages, hub_outages = (
            intervals.clip_to_bounds(df, start, end)
            for df in (self._store_out, self._hub_out)
        )
        stats = self._census
        durations = intervals.sum_overlap_duration(
            store_outages,
            hub_outages,
            [PRODUCT, PERIOD],
            [STORE],
            stats.most or 0,
            stats.all,
        )
        combined = self._states(every_pair).unionByName(
            durations, allowMissingColumns=True
        )
        state = struct(
            is_true(bool_or("is_logged")).alias("is_logged"),
            (~is_true(bool_or("lacks_history"))).alias("has_history"),
            fill_null(F.max("n_out_by_last_event"), 0).alias("n_out_by_last_event"),
            *[
                F.max(name).alias(name)
                for name in ("n_quanta", "n_out_without_history", "shared_micros")
            ],
            F.max(
                when(is_at_hub(), col("right_micros")).otherwise(col("left_micros"))
            ).alias("own_micros"),
        )
        by_place = repartition_by_row_count(
            combined, [PRODUCT, PERIOD], self._most_places() * self._periods.count
        ).groupBy(*PLACE, PERIOD)
        # A product has at most one row per store plus one hub row. The window copies the hub state to the store rows.
        hub = first(when(is_at_hub(), col("store")), ignorenulls=True).over(
            Window.partitionBy(PRODUCT, PERIOD)
        )
        states = by_place.agg(state.alias("store")).withColumn("hub", hub)
        return states.where(~is_at_hub()) if every_pair else states

    def _states(self, every_pair: bool) -> DataFrame:
        """Return each location's log state and out-of-stock quantum counts for periods with a possible outage.

        Every period also gets a row with only the quantum counts for each hub, and for each pair if ``every_pair``.
        """
        quanta = catalogue.get_assortment_quanta(self._tables).withColumn(
            "place", place_key()
        )
        totals = F.sum("copies").alias("n_quanta"), _count_quanta_above(lit(0)).alias(
            "n_out_without_history"
        )
        has_no_events = col(PERIOD).isNull()
        lacks_history = has_no_events | (col("opens_later") & (col("position") <= 0))
        opening_level = when(lacks_history, 0).when(
            col(START) <= self._periods.start(), fill_null(LEVEL, 0)
        )
        summaries = repartition_by_row_count(
            self._log_summaries(),
            ["place"],
            (self._census.all or 0) + self._most_places(),
        )
        outage_states = (
            quanta.join(summaries, "place", "left")
            .groupBy("place", PERIOD)
            .agg(
                bool_or("is_logged").alias("is_logged"),
                bool_or(lacks_history).alias("lacks_history"),
                _count_quanta_above(opening_level).alias("n_out_by_last_event"),
                *totals,
            )
            .withColumn(
                PERIOD,
                self._periods.each_between(
                    fill_null(PERIOD, 0), fill_null(PERIOD, self._periods.count)
                ),
            )
        )
        quantum_counts = (
            (quanta if every_pair else quanta.where(is_at_hub()))
            .groupBy("place")
            .agg(*totals)
        )
        states = outage_states.unionByName(
            quantum_counts.withColumn(PERIOD, self._periods.each()),
            allowMissingColumns=True,
        )
        return states.select("place.*", *states.drop("place").columns)

    def _log_summaries(self) -> DataFrame:
        """Return the last event and an ``is_logged`` outage flag for each location and period.

        The last event is the one whose position equals the number of events dated before the period end (see
        :func:`stock_logs.get_last_events`). An in-order timeline crosses that boundary once, at exactly that position.
        With late-arriving rows it crosses several times, and the count is the sum of the forward-crossing positions
        minus the sum of the backward-crossing positions. Only the few crossing intervals are therefore needed.
        The last event's fields may be null if it is in stock or is later than the start of every period.

        ``opens_later`` means the first recorded event is dated after the period, in which case ``position`` is exact.
        Periods in which a location is clearly in stock may be omitted, but any location with events has a period 0 row.
        """
        levels = self._levels.withColumns(
            {"here": self._periods.index(START), "there": self._periods.index(END)}
        )
        start_idx = col("here")
        end_idx = col("there")
        period = col(PERIOD)
        direction = (start_idx <= period).cast("int") - (end_idx <= period).cast("int")
        is_first = col("position") == 1
        bounds = start_idx, end_idx, when(is_first, 0)
        starts_by_last_period = col(START) <= timestamp_lit(
            self._periods.window.end - self._periods.length
        )
        carryover_levels = self._levels.where(is_low() & starts_by_last_period).select(
            PRODUCT, place_key(), "position", START, LEVEL
        )
        return (
            levels.withColumn(
                PERIOD, self._periods.each_between(least(*bounds), greatest(*bounds))
            )
            .groupBy(*PLACE, PERIOD)
            .agg(
                F.sum(direction * col("position")).alias("position"),
                bool_or(stock_logs.is_out() & period.between(start_idx, end_idx)).alias(
                    "is_logged"
                ),
                bool_or(is_first & (period < start_idx)).alias("opens_later"),
            )
            .select(
                PRODUCT, place_key(), PERIOD, "position", "is_logged", "opens_later"
            )
            # Lead with a scalar join key to avoid most struct comparisons in the join's sort.
            .join(carryover_levels, [PRODUCT, "place", "position"], "left")
            .drop(PRODUCT)
        )


def _count_quanta_above(level: Column) -> Column:
    """Count a location's quanta that exceed the stock level. A null level gives 0."""
    return F.sum(when(level < col("quantum"), col("copies")).otherwise(0))


def _outage_weight(state: Column, use_history: Column) -> Column:
    """Return the number of quanta for which a store or the hub is out of stock."""
    assumed_weight = when(use_history, state.n_out_by_last_event).otherwise(
        state.n_out_without_history
    )
    return when(state.is_logged, state.n_quanta).otherwise(assumed_weight)


def _outage_reason(state: Column, has_history: Column) -> Column:
    """Classify a state as ``logged``, ``carried_in`` (from before the period), ``no_history`` or ``in_stock``."""
    return (
        when(state.is_logged, "logged")
        .when(_outage_weight(state, has_history) == 0, "in_stock")
        .when(has_history, "carried_in")
        .otherwise("no_history")
    )


def format_score_report(scores: DataFrame, tables: Tables) -> DataFrame:
    """Convert a single period's scores to the report schema."""
    return catalogue.with_product_names(scores, tables).select(
        PRODUCT, "name_product", "psb"
    )


def availability_score(tables: Tables, window: TimeWindow) -> DataFrame:
    """Compute ``psb`` per assortment product: 100 if no time was lost, 0 if all stores lost the whole window."""
    return format_score_report(
        AvailabilityCalculator(tables, window.whole()).scores(), tables
    )


def store_availability(tables: Tables, window: TimeWindow) -> DataFrame:
    """Compute each assortment pair's lost time and availability percentage over the window."""
    lost_df = AvailabilityCalculator(tables, window.whole()).lost_time()
    available_pct = available_share("lost_micros", window.micros)
    return lost_df.select(
        *PAIR,
        seconds("lost_micros").alias("overlap_seconds"),
        available_pct.alias("availability"),
    )


def availability_breakdown(tables: Tables, window: TimeWindow) -> DataFrame:
    """Break down each assortment pair's lost time to distinguish logged outages from assumed and weighted ones."""
    lost_df = AvailabilityCalculator(tables, window.whole()).lost_time()
    return lost_df.select(
        *PAIR,
        "store_basis",
        "hub_basis",
        seconds("joint_micros").alias("joint_seconds"),
        "store_weight",
        "hub_weight",
        seconds("lost_micros").alias("overlap_seconds"),
    )


def availability_daily(tables: Tables, window: TimeWindow) -> DataFrame:
    """Compute each assortment product's daily score and its seven-day moving average."""
    days = window.by(DAY)
    rolling_window = (
        Window.partitionBy(PRODUCT)
        .orderBy(PERIOD)
        .rowsBetween(1 - MOVING_MEAN_DAYS, Window.currentRow)
    )
    moving_mean = when(
        col(PERIOD) >= MOVING_MEAN_DAYS - 1, avg("psb").over(rolling_window)
    )
    scores = AvailabilityCalculator(tables, days).scores()
    return scores.select(
        PRODUCT, days.first_day().alias("score_day"), "psb", moving_mean.alias("psb_7d")
    )


def interval_overlaps(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the overlaps between logged store and hub out-of-stock intervals for each assortment pair."""
    events = stock_logs.get_assortment_events(tables, since=window.start)
    levels = stock_logs.build_level_intervals(
        stock_logs.build_timelines(events), keep=stock_logs.is_out()
    )
    outages = stock_logs.out_intervals(levels, window.whole()).withColumn(
        "logged_start", col(START)
    )
    outages = intervals.clip_to_window(outages, window)
    store_outages = outages.where(~is_at_hub()).select("id", *PAIR, START, END)
    hub_outages = (
        outages.where(is_at_hub())
        .select(PRODUCT, col("logged_start").alias("hub_start"), START, END, LEVEL)
        .distinct()
    )
    overlaps = overlap_join(store_outages, hub_outages, [PRODUCT])
    return overlaps.withColumns(
        {START: greatest(START, OTHER_START), END: least(END, OTHER_END)}
    ).select(
        "id",
        *PAIR,
        "hub_start",
        col(START).alias("overlap_start"),
        col(END).alias("overlap_end"),
        seconds(intervals.length()).alias("overlap_seconds"),
    )
