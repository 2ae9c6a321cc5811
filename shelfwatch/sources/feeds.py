"""Tables as feeds: deliveries of new rows in a landing folder, read as a stream or in batches."""

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx

from shelfwatch.sources.files import Folder
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# The arrival-order expression for each feed, used to split its history into deliveries.
DELIVERY_ORDER = {
    "stock_history": "id",
    "hub_history": "id",
    "sale_history": "coalesce(date_end, date_start)",
    "oos_ticks": "date_tick",
    "supply_plan": "date_due",
}
DEFAULT_DELIVERIES = 3


def compute_delivery_boundaries(
    tables: Tables, name: str, count: int = DEFAULT_DELIVERIES
) -> list[str | None]:
    """Return the boundaries, as strings, that split a table into two or more deliveries of roughly equal size."""
    quantiles = percentile_approx(
        expr(DELIVERY_ORDER[name]), [i / count for i in range(1, count)], 100
    )
    return getattr(tables, name).agg(quantiles.cast("array<string>")).first()[0] or [
        None
    ] * (count - 1)


def in_deliveries(
    tables: Tables, name: str, borders: list[str | None] | None = None
) -> list[DataFrame]:
    """Split a table into consecutive deliveries without modifying its rows.

    This lets an incremental job backfill existing history in batches.
    """
    df = getattr(tables, name)
    order_col = expr(DELIVERY_ORDER[name])
    order_type = df.select(order_col).schema[0].dataType
    bounds = [
        lit(bound).cast(order_type)
        for bound in borders or compute_delivery_boundaries(tables, name)
    ]
    middle_ranges = [
        (order_col > lower) & (order_col <= upper) for lower, upper in pairwise(bounds)
    ]
    return [
        df.where(condition)
        for condition in (
            order_col <= bounds[0],
            *middle_ranges,
            order_col > bounds[-1],
        )
    ]


def write_delivery(
    df: DataFrame, landing_dir: str, name: str, label: str | None = None
) -> None:
    """Atomically append rows to a feed. Skip the write if a delivery with this ``label`` already exists."""
    feed = Folder(df.sparkSession, f"{landing_dir}/{name}.parquet")
    label = label or uuid.uuid4().hex
    if not feed.has(label):
        feed.create_folder(label, df.write.parquet)


def get_undelivered_rows(tables: Tables, landing_dir: str, name: str) -> DataFrame:
    """Return the table rows missing from its feed, preserving duplicates. The feed must be a subset of the table."""
    df = getattr(tables, name)
    feed_df = tables.spark.read.schema(df.schema).parquet(
        f"{landing_dir}/{name}.parquet", recursiveFileLookup=True
    )
    if not feed_df.exceptAll(df).isEmpty():
        raise ValueError(
            f"{name} lacks rows that were delivered to {landing_dir}; use a new folder"
        )
    return materialize(df.exceptAll(feed_df))


def read_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read the Parquet files under ``<landing_dir>/<name>.parquet`` as a stream with the declared schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{landing_dir}/{name}.parquet", recursiveFileLookup=True
    )
