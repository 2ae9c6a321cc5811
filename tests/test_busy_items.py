"""Tests for data skew, where one item has half of the log's events and the catalog is too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwatch import Tables, limits
from shelfwatch.jobs.archive import ArchivedLogs
from shelfwatch.plans import stock_logs
from tests.networks import Network, day
from tests.plans import count_shuffle_rows_per_task

N_ITEMS, N_DAYS, EVENTS_A_DAY = 100, 20, 2_000
N_EVENTS = N_DAYS * EVENTS_A_DAY


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    session, network = spark.newSession(), Network()
    session.conf.set(limits.MAX_BROADCAST_ROWS.setting, "50")
    session.conf.set(limits.MAX_ROWS_PER_KEY.setting, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for _ in range(N_ITEMS):
        network.stocked_product()
    events_df = session.range(N_EVENTS).selectExpr(
        "id",
        f"if(id % 2 = 0, 1, id div 2 % {N_ITEMS} + 1) AS id_productitem",
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 DAY * (id div {EVENTS_A_DAY}) AS date_event",
        "1 AS id_type",
        "5 AS instock_count",
    )
    return Tables.from_folder(session, network.write(tmp_path)).replace(
        stock_history=events_df
    )


def test_archiving_distributes_hot_key_across_tasks(tables, output):
    logs = ArchivedLogs(tables.spark, output)
    assert (
        max(
            count_shuffle_rows_per_task(
                tables.spark, lambda: logs.archive(tables, day(11))
            )
        )
        < N_EVENTS / 3
    )
    assert logs.archived("stock_history").count() == N_EVENTS / 2 - N_ITEMS
    assert logs.live("stock_history").count() == N_EVENTS / 2 + N_ITEMS


def test_catalog_join_distributes_hot_key_across_tasks(tables):
    totals_df = stock_logs.get_assortment_events(tables).agg(count("*"), F.sum("id"))
    assert (
        max(count_shuffle_rows_per_task(tables.spark, totals_df.collect)) < N_EVENTS / 3
    )
    assert tuple(totals_df.first()) == (N_EVENTS, sum(range(N_EVENTS)))
