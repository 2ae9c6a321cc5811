"""Contiguous outage episodes and the product, store and hub reports derived from them.

Unlike the availability score, these reports never double-count time and treat missing history as in stock.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hour,
    lit,
    product,
    row_number,
    struct,
    weekday,
    when,
)

from shelfwatch.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    interval_lit,
    micros_between,
    timestamp_lit,
    seconds,
)
from shelfwatch.functions.columns import fill_null
from shelfwatch.functions.numbers import floor_div
from shelfwatch.operators import intervals
from shelfwatch.operators.intervals import END, START
from shelfwatch.operators.joins import OTHER_END, overlap_join
from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans import catalogue, sale_share, stock_logs
from shelfwatch.plans.availability import available_share
from shelfwatch.plans.catalogue import PAIR, PRODUCT, STORE
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# A day is an anomaly if it is more than this many median absolute deviations above the store's median.
ANOMALY_DEVIATIONS = 3


def get_store_episodes(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the merged outage intervals of each assortment pair within the window."""
    return _build_episodes(
        tables, window, "stock_history", stock_logs.out_intervals, PAIR
    )


def get_hub_episodes(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the merged hub outage intervals of each assortment product within the window."""
    return _build_episodes(
        tables, window, "hub_history", stock_logs.hub_out_intervals, [PRODUCT]
    )


def _build_episodes(
    tables: Tables,
    window: TimeWindow,
    log_name: str,
    get_outages: Callable[[DataFrame, Periods], DataFrame],
    keys: list[str],
) -> DataFrame:
    timeline = stock_logs.build_timelines(
        stock_logs.get_assortment_events(tables, window.start, [log_name])
    )
    raw_outages = get_outages(
        stock_logs.build_level_intervals(timeline, keep=stock_logs.is_out()),
        window.whole(),
    )
    clipped = intervals.clip_to_window(raw_outages, window)
    return intervals.merge(
        clipped,
        keys,
        most_per_key=timeline.most_per_key,
        n_intervals=tables.row_count(log_name),
    )


def sum_outage_time(tables: Tables, periods: Periods, keys: list[str]) -> DataFrame:
    """Sum store episode ``out_micros`` per period by product, store or both, omitting groups without outages."""
    split_episodes = intervals.split_by_period(
        get_store_episodes(tables, periods.window), periods
    )
    return split_episodes.groupBy(*keys, PERIOD).agg(
        intervals.total_length().alias("out_micros")
    )


def sum_pair_outage_time(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return every assortment pair with its total ``out_micros`` in the window."""
    outage_time = sum_outage_time(tables, window.whole(), PAIR)
    pairs = catalogue.get_assortment_pairs(tables).join(outage_time, PAIR, "left")
    return pairs.select(*PAIR, fill_null("out_micros", 0).alias("out_micros"))


def _sum_store_outage_time(tables: Tables, periods: Periods) -> DataFrame:
    """Return ``n_products`` and their total ``out_micros`` for every assortment store and period."""
    episodes = get_store_episodes(tables, periods.window)
    stores = catalogue.get_assortment_stores(tables)
    return intervals.sum_duration_per_period(
        episodes, stores, [STORE], periods
    ).withColumnRenamed("micros", "out_micros")


def _format_episode_report(episodes: DataFrame, keys: list[str]) -> DataFrame:
    bounds = [col(START).alias("episode_start"), col(END).alias("episode_end")]
    return episodes.select(
        *keys, *bounds, seconds(intervals.length()).alias("out_seconds"), "n_intervals"
    )


def store_outage_episodes(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return one row per outage of an assortment pair, with its duration and source interval count."""
    return _format_episode_report(get_store_episodes(tables, window), PAIR)


def hub_outage_episodes(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return one row per hub outage of an assortment product, with its duration and source interval count."""
    return _format_episode_report(get_hub_episodes(tables, window), [PRODUCT])


def _overlap_duration_columns() -> tuple[Column, Column, Column]:
    return (
        fill_null("left_micros", 0),
        fill_null("right_micros", 0),
        fill_null("shared_micros", 0),
    )


def outage_cause_split(tables: Tables, window: TimeWindow) -> DataFrame:
    """Split each assortment product's outage time across its stores into store-only, hub-only and overlapping time.

    ``psb_once`` is the availability score with the overlapping time counted once.
    """
    store_episodes = materialize(get_store_episodes(tables, window))
    hub_episodes = materialize(get_hub_episodes(tables, window))
    store_micros, hub_micros, overlap_micros = _overlap_duration_columns()
    return (
        catalogue.get_assortment_products(tables)
        .join(
            intervals.sum_overlap_duration(store_episodes, hub_episodes, [PRODUCT]),
            PRODUCT,
            "left",
        )
        .select(
            PRODUCT,
            "n_stores",
            seconds(store_micros - overlap_micros).alias("store_only_seconds"),
            seconds(hub_micros * col("n_stores") - overlap_micros).alias(
                "hub_only_seconds"
            ),
            seconds(overlap_micros).alias("both_seconds"),
            available_share(
                overlap_micros, window.micros, catalogue.active_store_count(tables)
            ).alias("psb_once"),
        )
    )


def listing_stock_mismatch(tables: Tables, window: TimeWindow) -> DataFrame:
    """Split each assortment pair's time in the window by listing status and stock status."""
    listings = materialize(sale_share.merge_sale_intervals(tables, window))
    episodes = materialize(get_store_episodes(tables, window))
    listed_micros, out_micros, overlap_micros = _overlap_duration_columns()
    return (
        catalogue.get_assortment_pairs(tables)
        .join(intervals.sum_overlap_duration(listings, episodes, PAIR), PAIR, "left")
        .select(
            *PAIR,
            seconds(overlap_micros).alias("listed_out_seconds"),
            seconds(listed_micros - overlap_micros).alias("listed_ok_seconds"),
            seconds(out_micros - overlap_micros).alias("unlisted_out_seconds"),
            seconds(window.micros - listed_micros - out_micros + overlap_micros).alias(
                "unlisted_ok_seconds"
            ),
        )
    )


def network_outage_peaks(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return peak concurrent store outages, the peak's start and the all-store outage time per product with outages."""
    concurrency = (
        intervals.count_concurrent_intervals(
            materialize(get_store_episodes(tables, window)), [PRODUCT]
        )
        .groupBy(PRODUCT, "depth")
        .agg(F.min(START).alias("since"), intervals.total_length().alias("micros"))
    )
    peaks = concurrency.groupBy(PRODUCT).agg(
        F.max(struct("depth", "since", "micros")).alias("peak")
    )
    all_out_seconds = when(
        col("peak.depth") == col("n_stores"), seconds("peak.micros")
    ).otherwise(0.0)
    return peaks.join(catalogue.get_assortment_products(tables), PRODUCT).select(
        PRODUCT,
        "n_stores",
        col("peak.depth").alias("peak_stores"),
        col("peak.since").alias("peak_start"),
        all_out_seconds.alias("all_out_seconds"),
    )


def hub_recovery_lag(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the lag from each hub recovery to the recovery of each store that was out of stock at that time.

    If the store is ``still_out`` at the end of the window, the lag is only a lower bound.
    """
    window_end = timestamp_lit(window.end)
    # A store was out of stock at hub recovery if its outage overlaps the last microsecond of the hub outage.
    hub_recoveries = (
        get_hub_episodes(tables, window)
        .where(col(END) < window_end)
        .select(PRODUCT, (col(END) - interval_lit(MICROSECOND)).alias(START), END)
    )
    store_episodes = get_store_episodes(tables, window).select(*PAIR, START, END)
    return overlap_join(
        materialize(store_episodes), materialize(hub_recoveries), [PRODUCT]
    ).select(
        *PAIR,
        col(OTHER_END).alias("hub_back"),
        col(END).alias("store_back"),
        seconds(micros_between(OTHER_END, END)).alias("lag_seconds"),
        (col(END) == window_end).alias("still_out"),
    )


def outage_hour_profile(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each store's outage time and its share of total assortment time, by weekday (1 is Monday) and hour."""
    hours = window.by(HOUR)
    hour_start = hours.start()
    out_seconds = seconds(F.sum("out_micros"))
    return (
        _sum_store_outage_time(tables, hours)
        .groupBy(
            STORE,
            (weekday(hour_start) + 1).alias("day_of_week"),
            hour(hour_start).alias("hour_of_day"),
        )
        .agg(
            out_seconds.alias("out_seconds"),
            (100 * out_seconds / (F.sum("n_products") * HOUR.total_seconds())).alias(
                "out_share"
            ),
        )
    )


def store_outage_anomalies(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each store's daily out-of-stock share, flagging high outliers by median absolute deviation."""
    days = window.by(DAY)
    store_window = Window.partitionBy(STORE)
    out_micros = col("out_micros").cast("double")
    median = col("median")
    deviation = col("deviation")

    def to_percentage(micros: Column) -> Column:
        return 100 * seconds(micros) / (col("n_products") * DAY.total_seconds())

    return (
        _sum_store_outage_time(tables, days)
        .withColumn("median", F.median(out_micros).over(store_window))
        .withColumn(
            "deviation", F.median(F.abs(out_micros - median)).over(store_window)
        )
        .select(
            STORE,
            days.first_day().alias("stock_day"),
            to_percentage(out_micros).alias("out_share"),
            to_percentage(median).alias("median_share"),
            to_percentage(deviation).alias("median_deviation"),
            (out_micros > median + ANOMALY_DEVIATIONS * deviation).alias("is_anomaly"),
        )
    )


def worst_products_per_store(
    tables: Tables, window: TimeWindow, places: int = 10
) -> DataFrame:
    """Return the top ``places`` products by total outage time for each store and week."""
    weeks = window.by(WEEK)
    # Spark applies the rank limit within each task before the shuffle, so no task receives all of a store's rows.
    rank_window = Window.partitionBy(STORE, PERIOD).orderBy(desc("out_micros"), PRODUCT)
    ranked = sum_outage_time(tables, weeks, PAIR).withColumn(
        "place", row_number().over(rank_window)
    )
    return catalogue.with_product_names(
        ranked.where(col("place") <= places), tables
    ).select(
        STORE,
        weeks.first_day().alias("week_start"),
        "place",
        PRODUCT,
        "name_product",
        seconds("out_micros").alias("out_seconds"),
    )


def outage_survival_curve(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return each store's Kaplan-Meier estimate of the probability that an outage exceeds a given number of hours.

    Outages that reach the window end are right-censored: they count as at risk but never as finished. Outages already
    in progress at the window start are excluded, since their age is unknown.
    """
    ceil_hours = floor_div(intervals.length() - 1, lit(HOUR // MICROSECOND)) + 1
    counts = (
        get_store_episodes(tables, window)
        .where(col(START) > timestamp_lit(window.start))
        .groupBy(STORE, ceil_hours.cast("int").alias("duration_hours"))
        .agg(
            count("*").alias("n_episodes"),
            count_if(col(END) < timestamp_lit(window.end)).alias("n_finished"),
        )
    )
    # After aggregation, each store's partition has at most one row per hour of the time window.
    store_window = Window.partitionBy(STORE)
    survival = product(1 - col("n_finished") / col("n_at_risk")).over(
        store_window.orderBy("duration_hours")
    )
    return (
        counts.withColumn(
            "n_at_risk",
            F.sum("n_episodes").over(store_window.orderBy(desc("duration_hours"))),
        )
        .where(col("n_finished") > 0)
        .select(
            STORE,
            "duration_hours",
            "n_at_risk",
            "n_finished",
            survival.alias("survival"),
        )
    )
