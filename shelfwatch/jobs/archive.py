"""Archive old stock log events so that a weekly run scans only its own week instead of the full history."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfwatch.functions.clock import day_of, timestamp_lit
from shelfwatch.functions.columns import is_true
from shelfwatch.operators.joins import lookup_join
from shelfwatch.plans import catalogue
from shelfwatch.plans.stock_logs import LOG_ENTITY_KEYS
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.stored import PartitionedTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

LOG_NAMES = {"stock_history": "store", "hub_history": "hub"}
LIVE_GENERATION = 0


class ArchivedLogs:
    """The store and hub logs, each stored as one table partitioned by ``generation`` and day.

    Generation 0 is the live log, and each run writes the events it archives to a new generation. Both partitions
    are updated in one commit, so an interrupted run neither loses nor duplicates events.

    For each stock location (a product at a store or the hub), events are old if their id precedes that of its first
    event dated at or after the cutoff. All old events except the last are archived, which preserves the scores of
    any window that starts at or after the cutoff.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        def open_table(name: str) -> PartitionedTable:
            schema = f"{SCHEMAS[name]}, generation int, event_day date"
            return PartitionedTable(
                spark, f"{base_dir}/{name}", "generation", schema, within=["event_day"]
            )

        self._tables = {name: open_table(name) for name in LOG_ENTITY_KEYS}

    def live(self, name: str) -> DataFrame:
        """Return the ``stock_history`` or ``hub_history`` events retained for later windows."""
        return self._events(name, col("generation") == LIVE_GENERATION)

    def archived(self, name: str) -> DataFrame:
        """Return a log's archived events."""
        return self._events(name, col("generation") != LIVE_GENERATION)

    def in_place_of(self, tables: Tables) -> Tables:
        """Return ``tables`` with both stock logs replaced by the live logs."""
        return tables.replace(**{name: self.live(name) for name in LOG_ENTITY_KEYS})

    def archive(self, tables: Tables, cutoff: datetime) -> None:
        """Ingest new events and archive up to ``cutoff``, which must not be earlier than the previous cutoff."""
        tables.check(
            ["products", "product_items", "provider_products", *LOG_ENTITY_KEYS]
        )
        for name, table in self._tables.items():
            metadata = table.notes()
            events = getattr(tables, name)
            if metadata:
                if cutoff < datetime.fromisoformat(metadata["cutoff"]):
                    raise ValueError(
                        f"{table.path} is already archived up to {metadata['cutoff']}"
                    )
                events = materialize(
                    self.live(name).unionByName(
                        events.join(table.read(), "id", "left_anti")
                    )
                )
            generation = metadata.get("generation", LIVE_GENERATION) + 1
            tiered = _with_first_retained_id(events, tables, name, cutoff).select(
                *events.columns,
                when(col("id") < col("first_needed"), generation)
                .otherwise(LIVE_GENERATION)
                .alias("generation"),
                day_of("date_event").alias("event_day"),
            )
            table.replace_partitions(
                tiered,
                [LIVE_GENERATION, generation],
                cutoff=cutoff.isoformat(),
                generation=generation,
            )

    def counts(self) -> DataFrame:
        """Return row counts and id ranges by log, tier and day."""
        tier = (
            when(col("generation") == LIVE_GENERATION, "live")
            .otherwise("archive")
            .alias("tier")
        )
        logs = [
            table.read().select(
                lit(LOG_NAMES[name]).alias("log_name"), tier, "event_day", "id"
            )
            for name, table in self._tables.items()
        ]
        aggregates = (
            count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        return (
            reduce(DataFrame.union, logs)
            .groupBy("log_name", "tier", "event_day")
            .agg(*aggregates)
        )

    def _events(self, name: str, generation_filter: Column) -> DataFrame:
        return (
            self._tables[name]
            .read()
            .where(generation_filter)
            .drop("generation", "event_day")
        )


def _with_first_retained_id(
    events: DataFrame, tables: Tables, name: str, cutoff: datetime
) -> DataFrame:
    """Add ``first_needed``, the id of the last old event at each event's stock location, or null if there is none.

    Uses aggregations to avoid sorting the log.
    """
    entity_key = LOG_ENTITY_KEYS[name]
    entities = (
        catalogue.get_item_pairs(tables)
        if entity_key == catalogue.ITEM
        else catalogue.get_offer_products(tables)
    )
    entities = materialize(catalogue.filter_known_products(entities, tables))
    location_keys = entities.drop(entity_key).columns
    n_entities = entities.count()

    def with_boundary_id(
        alias: str, agg_func: Callable[[str], Column], candidates: DataFrame
    ) -> DataFrame:
        per_entity = candidates.groupBy(entity_key).agg(agg_func("id").alias(alias))
        per_location = (
            per_entity.join(entities, entity_key)
            .groupBy(*location_keys)
            .agg(agg_func(alias).alias(alias))
        )
        boundary_ids = materialize(
            entities.join(per_location, location_keys).select(entity_key, alias)
        )
        return lookup_join(
            events, boundary_ids, entity_key, n_entities, "left", spread_by="id"
        )

    is_recent = col("date_event") >= timestamp_lit(cutoff)
    pre_cutoff = with_boundary_id("first_recent", F.min, events.where(is_recent)).where(
        ~is_true(is_recent)
    )
    return with_boundary_id(
        "first_needed",
        F.max,
        pre_cutoff.where(~is_true(col("id") >= col("first_recent"))),
    )
