"""Tests for partitioning when forward-filling daily stock levels for each item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shelfwatch import Tables, TimeWindow
from shelfwatch.models import stockout_risk
from shelfwatch.plans import movements
from tests.networks import Network, day


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return (
        df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .tolist()
    )


def test_partitions_are_sized_by_output_rows_not_input_events(spark, tmp_path):
    network = Network()
    for _ in range(2_000):
        network.store_levels(network.stocked_product()[1], (0, 5))
    session = spark.newSession()
    session.conf.set("spark.shelfwatch.rowsPerTask", "2500")
    tables = Tables.from_folder(session, network.write(tmp_path))
    window = TimeWindow(day(1), day(51))
    for forward_fill in (
        movements.daily_stock_snapshot,
        stockout_risk._get_in_stock_days,
    ):
        partition_sizes = count_rows_per_partition(forward_fill(tables, window))
        assert sum(partition_sizes) == 100_000
        assert max(partition_sizes) < 5_000
