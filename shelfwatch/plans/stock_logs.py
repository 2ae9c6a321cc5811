"""Stock level timelines built from the store and hub change logs.

Timelines are partitioned by ``PLACE``, the product-location key; a null ``id_storepoint`` denotes the hub. Events
are sorted by id (insertion order) rather than event time, and each level is valid until the next event's timestamp.
A late-arriving event therefore makes the preceding interval reversed (end before start).
"""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, max_by, when

from shelfwatch.functions.clock import timestamp_lit
from shelfwatch.limits import MAX_HISTORY_ROWS
from shelfwatch.operators.intervals import END, START
from shelfwatch.operators.timeline import Timeline, next_value, sum_before, total
from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans import catalogue
from shelfwatch.plans.catalogue import ITEM, OFFER, PAIR, PRODUCT, STORE
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# Maps each log table to the key column of the entity whose stock level it records.
LOG_ENTITY_KEYS = {"stock_history": ITEM, "hub_history": OFFER}

PLACE = [PRODUCT, STORE]
LEVEL = "instock_count"
_EVENT_COLUMNS = ["id", *PLACE, "date_event", LEVEL, "quantum"]


def is_at_hub() -> Column:
    """Return whether a row's location is the hub."""
    return col(STORE).isNull()


def log_name() -> Column:
    """Return the name of a row's source log: ``hub`` or ``store``."""
    return when(is_at_hub(), "hub").otherwise("store")


def is_out() -> Column:
    """Return whether an event's stock level is below one quantum, or null if the level is unknown."""
    return col(LEVEL) < col("quantum")


def read_log_since(
    tables: Tables, table_name: str, since: datetime | None
) -> DataFrame:
    """Read a log, where possible pruning events that cannot affect results from ``since`` onwards.

    Events inserted before the first one dated at or after ``since`` are all older and come first in their
    timelines. Only the last of them per product-location can still be valid at ``since`` or be its last event, and
    dropping the rest shifts event positions and counts equally. This holds regardless of how late events arrive.
    Pruning replaces sorting a long history with one aggregation, and applies if history is over a quarter of the log.
    """
    log = getattr(tables, table_name)
    max_history_rows = MAX_HISTORY_ROWS.of(tables.spark)
    if since is None or tables.row_count(table_name) <= max_history_rows:
        return log
    first_recent_id, n_recent = (
        log.where(col("date_event") >= timestamp_lit(since))
        .agg(F.min("id"), count("*"))
        .first()
    )
    if tables.row_count(table_name) - n_recent <= max(max_history_rows, n_recent / 3):
        return log
    is_historical = (
        lit(True) if first_recent_id is None else col("id") < first_recent_id
    )
    last_value_exprs = [
        max_by(column, "id").alias(column) for column in ("id", "date_event", LEVEL)
    ]
    compacted_history = materialize(
        log.where(is_historical)
        .groupBy(LOG_ENTITY_KEYS[table_name])
        .agg(*last_value_exprs)
    )
    return (
        log.where(~is_historical)
        .select(*compacted_history.columns)
        .union(compacted_history)
    )


def get_store_events(tables: Tables, since: datetime | None = None) -> DataFrame:
    """Return the store events of known products, with their product-location key and quantum."""
    item_lookup = catalogue.with_pair_quantum(catalogue.get_known_items(tables), tables)
    log = read_log_since(tables, "stock_history", since)
    return catalogue.join_items(log, item_lookup, tables, spread_by="id").select(
        *_EVENT_COLUMNS
    )


def get_hub_events(tables: Tables, since: datetime | None = None) -> DataFrame:
    """Return the hub events of known products, with their product-location key and quantum."""
    offer_lookup = catalogue.with_hub_quantum(
        catalogue.filter_known_products(catalogue.get_offer_products(tables), tables),
        tables,
    )
    log = read_log_since(tables, "hub_history", since).withColumn(
        STORE, lit(None).cast("bigint")
    )
    return catalogue.join_offers(log, offer_lookup, tables, spread_by="id").select(
        *_EVENT_COLUMNS
    )


def get_all_events(tables: Tables) -> DataFrame:
    """Return the union of store and hub events for known products."""
    return get_store_events(tables).unionByName(get_hub_events(tables))


def get_assortment_events(
    tables: Tables,
    since: datetime | None = None,
    logs: Collection[str] = LOG_ENTITY_KEYS,
) -> DataFrame:
    """Return store events for assortment pairs and hub events for assortment products, from the selected ``logs``."""
    tables.check([*catalogue.INPUTS, *logs])
    tables.count_rows(["product_items", "provider_products", *(logs if since else ())])
    entity_lookup = catalogue.get_assortment_items_and_offers(tables)

    def read_events(table_name: str) -> DataFrame:
        join_fn = (
            catalogue.join_items
            if LOG_ENTITY_KEYS[table_name] == ITEM
            else catalogue.join_offers
        )
        return join_fn(
            read_log_since(tables, table_name, since),
            entity_lookup,
            tables,
            spread_by="id",
        ).select(*_EVENT_COLUMNS)

    return reduce(DataFrame.union, map(read_events, logs))


def build_timelines(events: DataFrame) -> Timeline:
    """Build event timelines partitioned by product-location and ordered by id."""
    return Timeline.of(events.withColumnRenamed("date_event", START), PLACE, ["id"])


def is_first_event() -> Column:
    """Return whether an event is the first in its timeline, for use in :func:`build_level_intervals` predicates."""
    return col("n_earlier") == 0


def build_level_intervals(
    timeline: Timeline,
    keep: Column,
    needed: Callable[[WindowSpec], Column] | None = None,
) -> DataFrame:
    """Convert events to intervals and materialize those for which ``keep`` is true; see :meth:`Timeline.extract`.

    The last interval of each timeline is open-ended. ``position`` is the 1-based row number in it before filtering.
    """
    filtered_intervals = timeline.extract(
        keep, needed, date_end=next_value(START), n_earlier=sum_before(lit(1))
    )
    return filtered_intervals.withColumn("position", col("n_earlier") + 1).drop(
        "n_earlier"
    )


def out_intervals(levels: DataFrame, periods: Periods) -> DataFrame:
    """Return the out-of-stock intervals that start before the end of a period and end at or after its start.

    Each interval is exploded into one row per matching period, with its end capped at the period end. Its start
    is unchanged. Empty and reversed intervals are retained.
    """
    return (
        levels.where(is_out())
        .withColumn(
            PERIOD, periods.each_between(periods.index(START), periods.index(END))
        )
        .select(
            "id", *PLACE, PERIOD, START, least(END, periods.end()).alias(END), LEVEL
        )
    )


def hub_out_intervals(levels: DataFrame, periods: Periods) -> DataFrame:
    """Return :func:`out_intervals` for the hub, deduplicated by product, period, bounds and stock level."""
    return out_intervals(levels, periods).drop("id", STORE).distinct()


def _build_stock_intervals(events: DataFrame, until: datetime) -> DataFrame:
    events_with_next = (
        Timeline.of(events, PLACE, ["id"])
        .scan(next_event=next_value("date_event"))
        .rows()
    )
    bounds = [
        col("date_event").alias(START),
        coalesce("next_event", timestamp_lit(until)).alias(END),
    ]
    return events_with_next.select("id", *PLACE, *bounds, LEVEL, "quantum")


def store_stock_intervals(tables: Tables, until: datetime) -> DataFrame:
    """Return the validity interval of each store stock level. Each pair's last interval ends at ``until``."""
    return _build_stock_intervals(get_store_events(tables), until)


def hub_stock_intervals(tables: Tables, until: datetime) -> DataFrame:
    """Return the validity interval of each hub stock level, with all offers of a product in one timeline."""
    return _build_stock_intervals(get_hub_events(tables), until).drop(STORE)


def store_oos_intervals(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the intervals overlapping the window in which a product's store stock was below one quantum."""
    levels = build_level_intervals(
        build_timelines(get_store_events(tables, since=window.start)), keep=is_out()
    )
    return out_intervals(levels, window.whole()).drop(PERIOD)


def hub_oos_intervals(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the intervals overlapping the window in which a product's hub stock was below one quantum."""
    levels = build_level_intervals(
        build_timelines(get_hub_events(tables, since=window.start)), keep=is_out()
    )
    return hub_out_intervals(levels, window.whole()).drop(PERIOD)


def get_last_events(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the last event before ``cutoff`` per product-location, as defined by the availability score.

    If n events are dated before the cutoff, this is the n-th in insertion order. With late-arriving events, it
    may not be the latest by event time and may even be dated after the cutoff.
    """
    is_before_cutoff = (col("date_event") < timestamp_lit(cutoff)).cast("int")
    ranked = Timeline.of(events, PLACE, ["id"]).scan(
        n_earlier=sum_before(lit(1)), n_before=total(is_before_cutoff)
    )
    return (
        ranked.rows()
        .where(col("n_earlier") + 1 == col("n_before"))
        .select(*events.columns)
    )


def store_last_level(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return the timestamp and stock level of each product-store pair's last event before ``cutoff``."""
    last_events = get_last_events(get_store_events(tables, since=cutoff), cutoff)
    return last_events.select(
        *PAIR, col("date_event").alias("store_date"), col(LEVEL).alias("store_level")
    )


def hub_last_level(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return the timestamp and stock level of each product's last hub event before ``cutoff``."""
    last_events = get_last_events(get_hub_events(tables, since=cutoff), cutoff)
    return last_events.select(
        PRODUCT, col("date_event").alias("hub_date"), col(LEVEL).alias("hub_level")
    )


def combined_last_level(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return the last store and hub stock levels of each product-store pair with store events before ``cutoff``."""
    return store_last_level(tables, cutoff).join(
        hub_last_level(tables, cutoff), PRODUCT, "left"
    )
