"""Jobs that load the raw logs and feeds into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from shelfwatch.functions.clock import DAY, day_of
from shelfwatch.operators.intervals import END, START
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import catalogue, movements
from shelfwatch.plans.catalogue import ITEM, OFFER, PAIR, PRODUCT
from shelfwatch.plans.stock_logs import LEVEL
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.stored import KeyedTable, PartitionedTable
from shelfwatch.sources.tables import Tables

LOADED = "loaded"


def validated_events(tables: Tables) -> DataFrame:
    """Union the store and hub logs, adding each event's product, store, day and validation result (``load_status``)."""
    known_products = catalogue.products(tables).select(
        PRODUCT, lit(True).alias("is_known")
    )
    items = catalogue.get_item_pairs(tables).join(known_products, PRODUCT, "left")
    offers = catalogue.get_offer_products(tables).join(known_products, PRODUCT, "left")
    store_log = catalogue.join_items(
        tables.stock_history, items, tables, "left"
    ).withColumn("log_name", lit("store"))
    hub_log = catalogue.join_offers(
        tables.hub_history, offers, tables, "left"
    ).withColumn("log_name", lit("hub"))
    status = (
        when(col(PRODUCT).isNull(), "unknown_owner")
        .when(col("is_known").isNull(), "unknown_product")
        .otherwise(LOADED)
    )
    return store_log.unionByName(hub_log, allowMissingColumns=True).select(
        "log_name",
        "id",
        ITEM,
        OFFER,
        *PAIR,
        "date_event",
        "id_type",
        LEVEL,
        status.alias("load_status"),
        day_of("date_event").alias("event_day"),
    )


class LoadedLogs:
    """The store and hub logs in one table, partitioned by ``load_status`` and day.

    Valid and quarantined events are updated in a single commit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, "load_status", within=["event_day"])

    def events(self) -> DataFrame:
        """Return the events that are valid for computing metrics."""
        return self._table.read().where(col("load_status") == LOADED)

    def quarantine(self) -> DataFrame:
        """Return the events quarantined for an unknown item, offer or product."""
        return self._table.read().where(col("load_status") != LOADED)

    def load(self, tables: Tables) -> None:
        """Overwrite the valid and quarantined events, scanning each source log once."""
        self._table.replace(validated_events(tables))


def load_stock_logs(tables: Tables, output: str) -> DataFrame:
    """Load the store and hub logs into ``output`` and return row counts and id ranges by log, day and status."""
    tables.check(
        [
            "products",
            "product_items",
            "provider_products",
            "stock_history",
            "hub_history",
        ]
    )
    logs = LoadedLogs(tables.spark, output)
    logs.load(tables)
    return (
        logs.events()
        .union(logs.quarantine())
        .groupBy("log_name", "event_day", "load_status")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(LEVEL).isNull()).alias("n_null_levels"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def write_daily_snapshot(tables: Tables, window: TimeWindow, output: str) -> DataFrame:
    """Overwrite the window's daily partitions in the snapshot table at ``output`` and return their rows."""
    tables.check(["product_items", "stock_history"])
    days = window.by(DAY).first_days()
    table = PartitionedTable(tables.spark, output, "stock_day")
    table.replace_partitions(movements.daily_stock_snapshot(tables, window), days)
    return table.read().where(col("stock_day").between(lit(days[0]), lit(days[-1])))


class SaleIntervals:
    """Sale intervals keyed by item and start time, upserted from a feed with duplicates and late-arriving end times.

    An interval's end only advances, from null (open) to the latest end seen. Merges are therefore idempotent and
    independent of batch boundaries and arrival order.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._intervals = KeyedTable(
            spark, f"{base_dir}/intervals", [ITEM, START], SCHEMAS["sale_history"]
        )
        self._quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", [ITEM, START, END], SCHEMAS["sale_history"]
        )

    def read(self) -> DataFrame:
        """Return the stored intervals. Open intervals have a null end."""
        return self._intervals.read()

    def quarantined(self) -> DataFrame:
        """Return the distinct feed rows that end before they start."""
        return self._quarantine.read()

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch from the feed, upserting only new or extended intervals."""
        self._quarantine.upsert(batch.where(col(END) < col(START)).distinct())
        valid = batch.where(col(END).isNull() | (col(END) >= col(START)))
        existing = self.read().select(
            ITEM, START, col(END).alias("stored_end"), lit(True).alias("is_stored")
        )
        merged = (
            valid.groupBy(ITEM, START)
            .agg(F.max(END).alias(END))
            .join(existing, [ITEM, START], "left")
            .withColumn(END, greatest(END, "stored_end"))
        )
        self._intervals.upsert(
            merged.where(
                col("is_stored").isNull() | ~col(END).eqNullSafe(col("stored_end"))
            )
        )
