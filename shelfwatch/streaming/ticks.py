"""Live tables fed by the monitor's out-of-stock ticks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelfwatch.functions.clock import DAY, day_of, interval_lit, start_of_hour
from shelfwatch.operators import intervals
from shelfwatch.operators.intervals import END, START
from shelfwatch.plans import catalogue
from shelfwatch.plans.catalogue import ITEM, STORE
from shelfwatch.plans.sale_share import TICK, is_flagged
from shelfwatch.sources.stored import KeyedTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize
from shelfwatch.streaming.live_table import LiveTable, get_day_partitions

TICK_MINUTES = TICK // timedelta(minutes=1)
# Tick timestamps can be slightly late, so the gap allowed within a run is somewhat longer than one tick interval.
MAX_GAP = timedelta(minutes=20)


class HourlyTickMinutes(LiveTable):
    """Tick count, distinct item count and out-of-stock minutes by flag, per store and hour.

    Each batch adds its totals to the stored ones. An item is counted only by the first batch to see it in an hour.
    """

    FEEDS = ("oos_ticks",)
    STATIC = ("product_items",)
    KEY = (STORE, "hour_start")
    SCHEMA = (
        "id_storepoint bigint, hour_start timestamp_ntz, n_ticks bigint, n_items bigint, "
        "ab_minutes bigint, instant_minutes bigint"
    )

    def part(self) -> Column:
        return day_of("hour_start")

    def changes(self, tables: Tables) -> DataFrame:
        return tables.oos_ticks.withColumn("hour_start", start_of_hour("date_tick"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_merged(batch_id):
            return
        per_item = batch_df.groupBy(ITEM, "hour_start").agg(
            count("*").alias("n_ticks"),
            (TICK_MINUTES * count_if("ab")).alias("ab_minutes"),
            (TICK_MINUTES * count_if("instant")).alias("instant_minutes"),
        )
        per_item = materialize(per_item)
        days = get_day_partitions(per_item, "hour_start")
        new_items = _deduplicate_across_batches(
            self, per_item, "hour_start", days, batch_id
        ).withColumn("n_items", lit(1))
        deltas = per_item.unionByName(new_items, allowMissingColumns=True)
        deltas = materialize(
            catalogue.sum_over_items(
                deltas, catalogue.get_item_pairs(self.tables), self.tables, self.KEY
            )
        )
        stored_totals = self.table.read(days.__contains__).join(
            deltas, list(self.KEY), "left_semi"
        )
        sums = [
            F.sum(name).alias(name)
            for name in stored_totals.columns
            if name not in self.KEY
        ]
        self.table.upsert(
            stored_totals.unionByName(deltas).groupBy(*self.KEY).agg(*sums),
            batch_id=batch_id,
        )


class TickRuns(LiveTable):
    """Each item's flagged ticks, sessionized into contiguous runs. A late tick can extend a run or merge two.

    Runs are partitioned by end date, so a batch skips those that ended well before its earliest tick.
    """

    FEEDS = ("oos_ticks",)
    KEY = (ITEM, "run_start")
    SCHEMA = "id_productitem bigint, run_start timestamp_ntz, run_end timestamp_ntz, n_times bigint"

    def part(self) -> Column:
        return day_of("run_end")

    def changes(self, tables: Tables) -> DataFrame:
        return tables.oos_ticks.where(is_flagged()).select(ITEM, "date_tick")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_merged(batch_id):
            return
        ticks = materialize(batch_df.distinct())
        if not (days := get_day_partitions(ticks, "date_tick")):
            return
        # End each interval MAX_GAP after its last tick, so overlapping or adjacent intervals form one run.
        padded_end = (col("date_tick") + interval_lit(MAX_GAP)).alias(END)
        new_ticks = _deduplicate_across_batches(
            self, ticks, "date_tick", days, batch_id
        )
        new_ticks = new_ticks.select(
            ITEM, col("date_tick").alias(START), padded_end, lit(1).alias("n_times")
        )
        spans = new_ticks.groupBy(ITEM).agg(
            F.min(START).alias("span_start"), F.max(END).alias("span_end")
        )
        lookback_day = str(date.fromisoformat(min(days)) - DAY)
        candidate_runs = materialize(
            self.table.read(lambda day: day >= lookback_day)
            .withColumns(
                {
                    START: col("run_start"),
                    END: col("run_end") + interval_lit(MAX_GAP - TICK),
                }
            )
            .join(spans, ITEM)
            .where((col(START) <= col("span_end")) & (col(END) >= col("span_start")))
            .select(*new_ticks.columns)
        )
        merged = intervals.merge(
            candidate_runs.union(new_ticks), [ITEM], weight="n_times"
        )
        # Delete a stored run unless a merged run with the same start and end-date partition overwrites it.
        runs = (
            merged.unionByName(candidate_runs.drop("n_times"), allowMissingColumns=True)
            .withColumn("run_end", col(END) - interval_lit(MAX_GAP - TICK))
            .groupBy(ITEM, col(START).alias("run_start"), self.part().alias("end_day"))
            .agg(
                F.max("run_end").alias("run_end"), F.max("n_intervals").alias("n_times")
            )
        )
        self.table.upsert(runs, remove=col("n_times").isNull(), batch_id=batch_id)


def _deduplicate_across_batches(
    live_table: LiveTable, df: DataFrame, time_col: str, days: set[str], batch_id: int
) -> DataFrame:
    """Return the batch's distinct (item, time) keys not seen in earlier batches, and record them by day partition."""
    schema = f"{ITEM} bigint, {time_col} timestamp_ntz, batch_id bigint"
    state_table = KeyedTable(
        live_table.tables.spark,
        f"{live_table.folder}/seen",
        [ITEM, time_col],
        schema,
        day_of(time_col),
    )
    seen_keys = state_table.read(days.__contains__).where(col("batch_id") < batch_id)
    unseen_df = df.join(seen_keys, [ITEM, time_col], "left_anti")
    return state_table.upsert(unseen_df.withColumn("batch_id", lit(batch_id))).drop(
        "batch_id"
    )
