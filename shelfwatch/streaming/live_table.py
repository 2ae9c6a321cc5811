"""Base classes for streaming jobs that incrementally update a stored table from a checkpointed stream."""

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.clock import day_of
from shelfwatch.sources import feeds
from shelfwatch.sources.files import Folder
from shelfwatch.sources.stored import KeyedTable, StoredTable
from shelfwatch.sources.tables import Tables

# Stores a replay's delivery boundaries and static table fingerprint, so it resumes consistently after a restart.
_REPLAY_FILE = "replay.json"


def includes_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table was last written by this micro-batch or a later one."""
    return table.notes().get("batch_id", -1) >= batch_id


def get_day_partitions(df: DataFrame, time_col: str) -> set[str]:
    """Return the distinct dates in a timestamp column, as partition names of a keyed table."""
    return {
        day
        for (day,) in df.select(day_of(time_col).cast("string")).distinct().collect()
    }


class LiveTable(ABC):
    """A keyed table in ``<folder>/table``, updated after every micro-batch of its input feeds.

    After a restart, Spark retries the unfinished batch with the same id and rows. Every :meth:`merge` is
    idempotent, so no row is lost or counted twice. There are no watermarks: late-arriving rows are never
    dropped.
    """

    # The streaming and static input tables, and the key and schema of the stored table.
    FEEDS: tuple[str, ...]
    STATIC: tuple[str, ...] = ()
    KEY: tuple[str, ...]
    SCHEMA: str

    def __init__(self, tables: Tables, folder: str) -> None:
        """``tables`` supplies the static tables."""
        self.tables = tables
        self.folder = folder
        self.table = KeyedTable(
            tables.spark, f"{folder}/table", self.KEY, self.SCHEMA, self.part()
        )

    def part(self) -> Column | None:
        """Return the partition expression, if any, so that a batch need not touch all of a growing table."""
        return None

    @abstractmethod
    def changes(self, tables: Tables) -> DataFrame:
        """Return the stream of changes to merge. The feeds in ``tables`` are streaming DataFrames."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of :meth:`changes` into the table. By default, upsert its rows as they are."""
        self.table.upsert(batch_df, batch_id=batch_id)

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged into the table."""
        return includes_batch(self.table, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, landing: str, **trigger: Any) -> StreamingQuery:
        """Start or resume streaming the feeds from a landing folder, with a trigger such as ``processingTime``."""
        streams = {
            name: feeds.read_feed(self.tables.spark, landing, name)
            for name in self.FEEDS
        }
        return (
            self.changes(self.tables.replace(**streams))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.merge)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing: str) -> None:
        """Process all data that has landed since the last call, then stop."""
        self.start(landing, availableNow=True).awaitTermination()

    def replay(self, n_deliveries: int = feeds.DEFAULT_DELIVERIES) -> DataFrame:
        """Backfill the table from the feeds' full history, one micro-batch per delivery, and return it.

        Deliveries are written to ``<folder>/landing``, which the job can keep streaming from. An interrupted replay
        resumes, and a rerun delivers the rows added to the feeds since. It fails if rows were removed from a feed or
        a static table has changed, because earlier batches cannot be rolled back.
        """
        self.tables.check(self.FEEDS + self.STATIC)
        folder = Folder(self.tables.spark, self.folder)
        landing = f"{self.folder}/landing"
        static_fingerprint = self.tables.fingerprint(self.STATIC)
        is_rerun = folder.has(_REPLAY_FILE)
        if not is_rerun:
            if self.table.exists():
                raise FileExistsError(
                    f"{self.table.path} has rows already, which a replay would count again"
                )
            boundaries = {
                name: feeds.compute_delivery_boundaries(self.tables, name, n_deliveries)
                for name in self.FEEDS
            }
            folder.create_text(
                _REPLAY_FILE,
                json.dumps({"borders": boundaries, "static": static_fingerprint}),
            )
        metadata = json.loads(folder.read_text(_REPLAY_FILE))
        if metadata["static"] != static_fingerprint:
            raise ValueError(
                f"One of {self.STATIC} has changed since {self.folder} was begun; use a new folder"
            )

        feed_deliveries = [
            feeds.in_deliveries(self.tables, name, metadata["borders"][name])
            for name in self.FEEDS
        ]
        for index, delivery in enumerate(zip(*feed_deliveries, strict=True)):
            for name, df in zip(self.FEEDS, delivery, strict=True):
                feeds.write_delivery(df, landing, name, label=f"history-{index}")
            self.catch_up(landing)
        if is_rerun:
            undelivered = {
                name: feeds.get_undelivered_rows(self.tables, landing, name)
                for name in self.FEEDS
            }
            for name, df in undelivered.items():
                if not df.isEmpty():
                    feeds.write_delivery(df, landing, name)
            self.catch_up(landing)
        return self.read()


class RollupTable(LiveTable):
    """A live table in which each row aggregates the running totals of several items.

    The stream aggregates per item before joining the catalogue, because Spark doesn't split skewed joins in a
    stateful stream. The totals are mirrored in ``<folder>/details``, and each batch re-aggregates only the rows
    whose items it changed.
    """

    DETAIL_KEY: tuple[str, ...]
    DETAIL_SCHEMA: str

    def __init__(self, tables: Tables, folder: str, **parameters: str) -> None:
        """``parameters`` are the settings that the totals depend on. They can't change once the table has rows."""
        super().__init__(tables, folder)
        self._details = KeyedTable(
            tables.spark, f"{folder}/details", self.DETAIL_KEY, self.DETAIL_SCHEMA
        )
        self._parameters = parameters
        if self._details.exists() and self._details.notes() != parameters:
            raise ValueError(
                f"{folder} was built for {self._details.notes()}, not for {parameters}"
            )

    @abstractmethod
    def roll_up(self, details: DataFrame) -> DataFrame:
        """Aggregate detail rows into table rows. ``details`` holds all detail rows for a subset of the keys."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = (
            self._details.upsert(batch_df, **self._parameters)
            .select(*self.KEY)
            .distinct()
        )
        details = self._details.read().join(changed_keys, list(self.KEY), "left_semi")
        self.table.upsert(self.roll_up(details), batch_id=batch_id)
