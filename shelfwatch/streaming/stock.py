"""Live tables fed by the stock logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from shelfwatch.functions.clock import day_of
from shelfwatch.functions.columns import is_true
from shelfwatch.operators.joins import asof_join, lookup_join
from shelfwatch.operators.timeline import Timeline, max_before, previous_non_null
from shelfwatch.plans import catalogue, stock_logs
from shelfwatch.plans.catalogue import ITEM, PAIR, PRODUCT
from shelfwatch.plans.stock_logs import LEVEL, PLACE, is_at_hub
from shelfwatch.sources.stored import KeyedTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize
from shelfwatch.streaming.live_table import LiveTable, RollupTable, includes_batch

_OPEN = "open"


class CurrentStock(RollupTable):
    """The latest event (by id) for each product and store, with an out-of-stock flag."""

    FEEDS = ("stock_history",)
    STATIC = ("products", "product_items", "store_points")
    KEY = tuple(PAIR)
    SCHEMA = (
        "id_product bigint, id_storepoint bigint, id bigint, date_event timestamp_ntz, instock_count int, "
        "is_out boolean, n_events bigint"
    )
    DETAIL_KEY = (ITEM,)
    DETAIL_SCHEMA = f"id_productitem bigint, {SCHEMA}"

    def changes(self, tables: Tables) -> DataFrame:
        n_events = count("*").alias("n_events")
        per_item = tables.stock_history.groupBy(ITEM).agg(
            *_latest_event_aggs("date_event", LEVEL), n_events
        )
        item_lookup = catalogue.with_pair_quantum(
            catalogue.get_known_items(tables), tables
        )
        return catalogue.join_items(per_item, item_lookup, tables).withColumn(
            "is_out", stock_logs.is_out()
        )

    def roll_up(self, details: DataFrame) -> DataFrame:
        n_events = F.sum("n_events").alias("n_events")
        return details.groupBy(*PAIR).agg(
            *_latest_event_aggs("date_event", LEVEL, "is_out"), n_events
        )


def _latest_event_aggs(*columns: str) -> list[Column]:
    return [max_by(name, "id").alias(name) for name in ("id", *columns)]


class StockoutAlerts(LiveTable):
    """One alert per stock-out of an assortment product-store pair, closed by the next in-stock event.

    The feed must arrive in id order. The open alerts in the table are the only state: each is added back to its
    pair's timeline as its opening event, so even a heavily skewed pair is spread over many tasks. Open alerts
    have their own partition, and batches never reread the closed ones.
    """

    FEEDS = ("stock_history",)
    STATIC = catalogue.INPUTS
    KEY = ("open_id",)
    SCHEMA = (
        "open_id bigint, id_product bigint, id_storepoint bigint, opened_at timestamp_ntz, "
        "close_id bigint, closed_at timestamp_ntz"
    )

    def part(self) -> Column:
        return coalesce(day_of("closed_at").cast("string"), lit(_OPEN))

    def changes(self, tables: Tables) -> DataFrame:
        events = stock_logs.get_assortment_events(tables, logs=self.FEEDS).where(
            col(LEVEL).isNotNull()
        )
        return events.select(
            *PAIR, "id", "date_event", stock_logs.is_out().alias("is_out")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_merged(batch_id):
            return
        events = materialize(batch_df)
        min_id, max_id = events.agg(F.min("id"), F.max("id")).first()
        if min_id is None:
            return
        last_seen_id = self.table.notes().get("highest_id")
        if last_seen_id is not None and min_id <= last_seen_id:
            raise ValueError(
                f"Event {min_id} arrived after event {last_seen_id}, but alerts need the log in id order"
            )
        open_alerts = (
            self.table.read(lambda partition: partition == _OPEN)
            .join(events.select(*PAIR).distinct(), PAIR, "left_semi")
            .select(*PAIR, "open_id", "opened_at", lit(True))
            .toDF(*events.columns)
        )
        # Closing an alert from an earlier batch also emits a tombstone row to delete it from the open partition.
        needs_tombstone = (col("open_id") < min_id) & col("close_id").isNotNull()
        updates = (
            _build_alerts(open_alerts.union(events))
            .withColumn(
                "leaves",
                explode(
                    when(needs_tombstone, lit([False, True])).otherwise(lit([False]))
                ),
            )
            .withColumn("closed_at", when(~col("leaves"), col("closed_at")))
        )
        self.table.upsert(
            updates, remove=col("leaves"), batch_id=batch_id, highest_id=max_id
        )


def _build_alerts(events: DataFrame) -> DataFrame:
    opens_alert = col("is_out") & ~is_true("was_out")
    closes_alert = ~col("is_out") & is_true("was_out")
    timeline = Timeline.of(events, PAIR, ["id"]).scan(
        was_out=previous_non_null("is_out")
    )
    return (
        timeline.scan(last_opened=max_before(when(opens_alert, col("id"))))
        .rows()
        .where(opens_alert | closes_alert)
        .groupBy(
            *PAIR,
            when(opens_alert, col("id")).otherwise(col("last_opened")).alias("open_id"),
        )
        .agg(
            F.max(when(opens_alert, col("date_event"))).alias("opened_at"),
            F.max(when(closes_alert, col("id"))).alias("close_id"),
            F.max(when(closes_alert, col("date_event"))).alias("closed_at"),
        )
    )


class JointStockouts(LiveTable):
    """Out-of-stock events of assortment pairs where the hub's latest event at that time was also out of stock.

    Each batch as-of joins its store events to the hub events, and rejoins earlier store events dated at or after one
    of its hub events for the same product. To support this, ``<folder>/events`` stores hub events and out-of-stock
    store events partitioned by day, and a batch reads only the partitions from its earliest event onwards.

    The hub state before those partitions is carried forward: a product's last hub event of each day is copied to
    the next day on which it has a hub event, or to ``<folder>/newest`` until there is such a day.
    """

    FEEDS = ("stock_history", "hub_history")
    STATIC = catalogue.INPUTS
    KEY = ("id",)
    SCHEMA = (
        "id bigint, id_product bigint, id_storepoint bigint, date_event timestamp_ntz, "
        "hub_id bigint, hub_date timestamp_ntz"
    )
    EVENT_SCHEMA = (
        "id_product bigint, id_storepoint bigint, id bigint, date_event timestamp_ntz, is_out boolean, "
        "log_name string, batch_id bigint, filed_under date"
    )

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        spark = tables.spark
        partition_col = col("filed_under")
        self._events = KeyedTable(
            spark,
            f"{folder}/events",
            ["log_name", "id"],
            self.EVENT_SCHEMA,
            partition_col,
        )
        self._newest = KeyedTable(
            spark, f"{folder}/newest", [PRODUCT], self.EVENT_SCHEMA
        )

    def part(self) -> Column:
        return day_of("date_event")

    def changes(self, tables: Tables) -> DataFrame:
        events = stock_logs.get_assortment_events(tables).withColumn(
            "is_out", is_true(stock_logs.is_out())
        )
        columns = [
            *PLACE,
            "id",
            "date_event",
            "is_out",
            stock_logs.log_name().alias("log_name"),
        ]
        return events.where(is_at_hub() | col("is_out")).select(*columns)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_merged(batch_id):
            return
        new_events = materialize(
            batch_df.withColumns(
                {"batch_id": lit(batch_id), "filed_under": day_of("date_event")}
            )
        )
        first_day = new_events.agg(F.min("filed_under").cast("string")).first()[0]
        if first_day is None:
            return
        hub_changed_from = F.min(when(is_at_hub(), col("date_event"))).alias(
            "hub_changed_from"
        )
        products = materialize(new_events.groupBy(PRODUCT).agg(hub_changed_from))
        if not includes_batch(self._newest, batch_id):
            self._file(
                new_events,
                products.where(col("hub_changed_from").isNotNull()),
                batch_id,
            )

        recent_events = (
            self._events.read(lambda day: day >= first_day)
            .union(self._newest.read())
            .drop("filed_under")
        )
        events = materialize(
            lookup_join(recent_events, products, PRODUCT, products.count())
        )
        is_new = col("batch_id") == batch_id
        affected_events = events.where(
            ~is_at_hub() & (is_new | (col("date_event") >= col("hub_changed_from")))
        )
        hub_events = (
            events.where(is_at_hub())
            .select(PRODUCT, "id", "date_event", "is_out", "batch_id")
            .distinct()
        )
        latest = col("latest")
        is_joint = is_true(latest.is_out)
        matches = (
            asof_join(
                affected_events.select(*PAIR, "id", "date_event", "batch_id"),
                hub_events,
                [PRODUCT],
                "date_event",
            )
            .where(when(is_new, is_joint).otherwise(latest.batch_id == batch_id))
            .withColumns({"hub_id": latest.id, "hub_date": latest.date_event})
        )
        self.table.upsert(matches, remove=~is_joint, batch_id=batch_id)

    def _file(
        self, new_events: DataFrame, hub_products: DataFrame, batch_id: int
    ) -> None:
        """Store a batch's events and carry the hub state forward. The first upsert is idempotent on retry."""
        hub_events = new_events.where(is_at_hub()).unionByName(
            self._newest.read().join(hub_products, PRODUCT, "left_semi")
        )
        last_event = max_by(
            struct(*new_events.drop("filed_under").columns), struct("date_event", "id")
        ).alias("last")
        next_day = (
            lead("day")
            .over(Window.partitionBy(PRODUCT).orderBy("day"))
            .alias("filed_under")
        )
        carryover = (
            hub_events.groupBy(PRODUCT, day_of("date_event").alias("day"))
            .agg(last_event)
            .select("last.*", next_day)
        )
        carryover = materialize(carryover)
        is_latest = col("filed_under").isNull()
        self._events.upsert(new_events.unionByName(carryover.where(~is_latest)))
        self._newest.upsert(carryover.where(is_latest), batch_id=batch_id)
