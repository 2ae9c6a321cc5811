"""Incremental refresh of the weekly availability scores table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwatch.functions.clock import WEEK
from shelfwatch.periods import Periods, TimeWindow
from shelfwatch.plans import catalogue
from shelfwatch.plans.availability import AvailabilityCalculator
from shelfwatch.plans.catalogue import ITEM, OFFER, PRODUCT
from shelfwatch.plans.stock_logs import LOG_ENTITY_KEYS
from shelfwatch.sources.feeds import compute_delivery_boundaries
from shelfwatch.sources.stored import KeyedTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

LOGS = tuple(LOG_ENTITY_KEYS)
SCORES_SCHEMA = "id_product bigint, week_start date, psb double"

# Maximum event id per log; None for an empty log.
HighWaterMarks = dict[str, int | None]


class WeeklyScores:
    """Persisted weekly availability scores for a time window.

    Events must be appended to the logs in id order. Each log's high-water mark is committed together with the
    scores, so a refresh is idempotent and safe to interrupt.
    """

    def __init__(self, spark: SparkSession, path: str, window: TimeWindow) -> None:
        self._weeks = window.by(WEEK)
        self._table = KeyedTable(spark, path, [PRODUCT, "week_start"], SCORES_SCHEMA)

    def read(self) -> DataFrame:
        """Return the ``psb`` score per assortment product and ``week_start``."""
        return self._table.read()

    def highest_ids(self) -> HighWaterMarks | None:
        """Return each log's committed high-water mark, or None before the first refresh."""
        metadata = self._table.notes()
        if metadata and metadata["window"] != str(self._weeks.window):
            raise ValueError(
                f"{self._table.path} holds the scores of {metadata['window']}, not of {self._weeks.window}"
            )
        return metadata.get("highest_ids")

    def refresh(self, tables: Tables) -> None:
        """Process the events appended to the logs since the last refresh.

        Only products with new events are recomputed, starting from the week of the earliest new event, however
        late it arrived. A catalogue change triggers a full recompute of all products and weeks, and deletes
        products that are no longer in the assortment.
        """
        committed_ids = self.highest_ids()
        stored_fingerprint = self._table.notes().get("catalogue")
        latest_ids = {
            name: getattr(tables, name).agg(F.max("id")).first()[0] for name in LOGS
        }
        current_fingerprint = tables.fingerprint(catalogue.INPUTS)
        if current_fingerprint == stored_fingerprint and not _is_ahead(
            latest_ids, committed_ids
        ):
            return
        if committed_ids is not None and _is_ahead(committed_ids, latest_ids):
            raise ValueError(
                f"The logs end at the ids {latest_ids}, but the scores already cover {committed_ids}"
            )

        if current_fingerprint == stored_fingerprint:
            affected_tables = tables.for_products(
                materialize(_products_with_new_events(tables, committed_ids))
            )
            scores = self._scores(
                affected_tables,
                self._weeks_changed_by(_filter_new_events(tables, committed_ids)),
            )
        else:
            scores = self._scores(tables, self._weeks).join(
                self.read().drop("psb"), self._table.key, "full"
            )
        metadata = {
            "window": str(self._weeks.window),
            "highest_ids": latest_ids,
            "catalogue": current_fingerprint,
        }
        self._table.upsert(scores, remove=col("psb").isNull(), **metadata)

    def catch_up(self, tables: Tables) -> None:
        """Process the events above the committed high-water marks in batches, with one refresh per batch."""
        backlog = _filter_new_events(tables, self.highest_ids() or dict.fromkeys(LOGS))
        for bounds in zip(
            *[compute_delivery_boundaries(backlog, name) for name in LOGS], strict=True
        ):
            end_ids = {
                name: int(bound)
                for name, bound in zip(LOGS, bounds, strict=True)
                if bound is not None
            }
            logs = {
                name: getattr(tables, name).where(col("id") <= end_id)
                for name, end_id in end_ids.items()
            }
            self.refresh(tables.replace(**logs))
        self.refresh(tables)

    def _scores(self, tables: Tables, weeks: Periods) -> DataFrame:
        return (
            AvailabilityCalculator(tables, weeks)
            .scores()
            .withColumn("week_start", weeks.first_day())
        )

    def _weeks_changed_by(self, new_events: Tables) -> Periods:
        """Return the weeks from the earliest new event onward, always including the last week.

        New events sort last in their timelines, so in a week that ends before all of them, they neither shorten an
        interval nor change which event is the latest.
        """
        event_times = DataFrame.union(
            *[getattr(new_events, name).select("date_event") for name in LOGS]
        )
        earliest_week = event_times.agg(self._weeks.index(F.min("date_event"))).first()[
            0
        ]
        start_week = min(max(earliest_week, 0), self._weeks.count - 1)
        window = self._weeks.window
        return TimeWindow(window.start + start_week * WEEK, window.end).by(WEEK)


def _is_ahead(ids: HighWaterMarks, other_ids: HighWaterMarks) -> bool:
    """Return whether any log's high-water mark is greater in ``ids`` than in ``other_ids``."""
    return any(
        ids[name] is not None
        and (other_ids[name] is None or ids[name] > other_ids[name])
        for name in LOGS
    )


def _filter_new_events(tables: Tables, committed_ids: HighWaterMarks) -> Tables:
    """Return the tables with each log filtered to the events above its high-water mark."""
    cutoffs = {
        name: max_id for name, max_id in committed_ids.items() if max_id is not None
    }
    return tables.replace(
        **{
            name: getattr(tables, name).where(col("id") > cutoffs[name])
            for name in cutoffs
        }
    )


def _products_with_new_events(
    tables: Tables, committed_ids: HighWaterMarks
) -> DataFrame:
    def get_changed_keys(log_name: str) -> DataFrame:
        return (
            getattr(_filter_new_events(tables, committed_ids), log_name)
            .select(LOG_ENTITY_KEYS[log_name])
            .distinct()
        )

    store_products = (
        catalogue.get_item_pairs(tables)
        .join(get_changed_keys("stock_history"), ITEM)
        .select(PRODUCT)
    )
    hub_products = (
        catalogue.get_offer_products(tables)
        .join(get_changed_keys("hub_history"), OFFER)
        .select(PRODUCT)
    )
    return store_products.union(hub_products).distinct()
