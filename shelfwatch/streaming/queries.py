"""Query entry points for the streaming jobs, each replaying the history in a folder of Parquet tables.

Each builds a live table under ``output`` and returns it. ``output`` defaults to a new folder in the shared
workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.periods import TimeWindow
from shelfwatch.reporting_calendar import RUN_WINDOW
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import new_folder_path
from shelfwatch.streaming.shares import LiveSaleShare, LiveSupply
from shelfwatch.streaming.stock import CurrentStock, JointStockouts, StockoutAlerts
from shelfwatch.streaming.ticks import HourlyTickMinutes, TickRuns


def stream_current_stock(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the current stock state of every product in every store."""
    return CurrentStock(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    ).replay()


def stream_stockout_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return alerts that open when an assortment product goes out of stock in a store and close on restock."""
    return StockoutAlerts(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    ).replay()


def stream_joint_stockouts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the store stock-outs that occurred while the hub was also out of stock."""
    return JointStockouts(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    ).replay()


def stream_sale_share(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = RUN_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Return a week's on-sale share report, updated incrementally from streamed sale intervals and ticks."""
    return LiveSaleShare(
        Tables.from_folder(spark, folder), output or new_folder_path(spark), window
    ).replay()


def stream_tick_minutes_hourly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the hourly out-of-stock minutes per store, updated for late-arriving ticks."""
    return HourlyTickMinutes(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    ).replay()


def stream_tick_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each item's flagged ticks, sessionized into contiguous runs."""
    return TickRuns(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    ).replay()


def stream_supply_completeness(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the trailing seven-day supply completeness per product and run date."""
    return LiveSupply(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    ).replay()
