"""Tests for live tables with late-arriving data, crashes and restarts."""

from contextlib import closing
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfwatch import Tables, cli
from shelfwatch.reporting_calendar import RUN_WINDOW
from shelfwatch.sources import feeds, stored
from shelfwatch.sources.stored import KeyedTable
from shelfwatch.streaming.live_table import LiveTable
from shelfwatch.streaming.shares import LiveSupply
from shelfwatch.streaming.stock import JointStockouts, StockoutAlerts
from shelfwatch.streaming.ticks import HourlyTickMinutes, TickRuns
from tests.compare import ParallelCheckRunner, assert_same_rows, run_reference_query
from tests.faults import stopped_at_commit
from tests.networks import Network, day


def scrambled(tables: Tables, name: str) -> list[DataFrame]:
    """Split a table by hash into three deliveries spanning the full history, so most rows in later ones arrive late."""
    df = getattr(tables, name)
    return [
        df.where(pmod(xxhash64(*df.columns), lit(3)) == bucket) for bucket in range(3)
    ]


def deliver_with_crashes(live_table: LiveTable, landing_dir: str) -> None:
    """Ingest three batches, crashing once before a table commit and once between the commit and Spark's checkpoint."""
    split_feed = (
        feeds.in_deliveries if isinstance(live_table, StockoutAlerts) else scrambled
    )
    deliveries_by_feed = {
        name: split_feed(live_table.tables, name) for name in live_table.FEEDS
    }
    for batch_id in range(3):
        for name, deliveries in deliveries_by_feed.items():
            feeds.write_delivery(deliveries[batch_id], landing_dir, name)
        if batch_id > 0:
            with stopped_at_commit(1, after=batch_id == 2, table=live_table.table):
                live_table.catch_up(landing_dir)
        live_table.catch_up(landing_dir)


@pytest.fixture(scope="module")
def checks(request, spark, messy_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_recovery(name: str) -> None:
        window_args = [RUN_WINDOW] if name == "sale_share" else []
        live_table = cli.LIVE_TABLES[name](
            Tables.from_folder(spark, messy_folder), f"{root}/{name}", *window_args
        )
        deliver_with_crashes(live_table, f"{root}/{name}_landing")
        assert_same_rows(
            live_table.read(), run_reference_query(messy_folder, f"stream_{name}")
        )

    # With MAX_UPSERTS = 1, the third batch compacts every partition that all three batches have written to.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored, "MAX_UPSERTS", 1)
        with closing(
            ParallelCheckRunner(
                request, "test_late_rows_and_crashes_change_nothing", check_recovery
            )
        ) as runner:
            yield runner


@pytest.mark.parametrize("name", cli.LIVE_TABLES)
def test_late_rows_and_crashes_change_nothing(request, checks, name):
    checks.wait_for(request)


@pytest.fixture(scope="module")
def costs(request, spark, tmp_path_factory):
    """Load 60 days of identical daily events, then check how many stored rows a one-day incremental batch reads."""
    network = Network()
    root = tmp_path_factory.mktemp("costs")
    _, item_id, offer_id = network.stocked_product()
    for i in range(61):
        network.store_levels(
            item_id, (i + 0.2, 0), (i + 0.4, 5), (i + 0.6, 0), (i + 0.8, 5)
        )
        network.hub_levels(offer_id, (i + 0.5, 5), (i + 0.9, 0))
        network.add(
            "oos_ticks", id_productitem=item_id, date_tick=day(i + 0.25), ab=True
        )
    folder = network.write(root / "input")
    original_read = KeyedTable.read
    rows_read = {}

    def read_and_count_rows(table: KeyedTable, *args) -> DataFrame:
        df = original_read(table, *args)
        name = Path(table.path).parent.name
        if name in rows_read:
            rows_read[name] += sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in df.inputFiles()
            )
        return df

    def check(name: str) -> None:
        live_table = cli.LIVE_TABLES[name](
            Tables.from_folder(spark, folder), f"{root}/{name}"
        )
        for operator in ("<", ">"):
            rows_read[name] = 0
            for feed in live_table.FEEDS:
                time_col = "date_tick" if feed == "oos_ticks" else "date_event"
                batch_df = getattr(live_table.tables, feed).where(
                    f"{time_col} {operator} '{day(60)}'"
                )
                feeds.write_delivery(batch_df, f"{root}/{name}_landing", feed)
            live_table.catch_up(f"{root}/{name}_landing")
        assert rows_read.pop(name) <= 10
        assert not (root / name / "checkpoint" / "state").exists()
        assert_same_rows(
            live_table.read(), run_reference_query(folder, f"stream_{name}")
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "read", read_and_count_rows)
        with closing(
            ParallelCheckRunner(
                request, "test_a_small_batch_reads_little_of_a_long_history", check
            )
        ) as runner:
            yield runner


@pytest.mark.parametrize(
    "name", ["stockout_alerts", "joint_stockouts", "tick_minutes_hourly", "tick_runs"]
)
def test_a_small_batch_reads_little_of_a_long_history(request, costs, name):
    costs.wait_for(request)


def test_alert_is_inserted_on_open_and_updated_on_close(spark, tmp_path, output):
    network = Network()
    network.store_levels(
        network.stocked_product()[1], (1, 5), (2, 0), (3, None), (4, 0), (5, 5)
    )
    tables = Tables.from_folder(spark, network.write(tmp_path / "input"))
    landing_dir = str(tmp_path / "landing")

    def ingest_and_get_alerts(condition: str) -> list[tuple]:
        feeds.write_delivery(
            tables.stock_history.where(condition), landing_dir, "stock_history"
        )
        alerts = StockoutAlerts(tables, output)
        alerts.catch_up(landing_dir)
        return [(row.open_id, row.close_id) for row in alerts.read().collect()]

    assert ingest_and_get_alerts("id IN (2, 3)") == [(2, None)]
    assert ingest_and_get_alerts("id IN (4, 5)") == [(2, 5)]
    with pytest.raises(StreamingQueryException, match="in id order"):
        ingest_and_get_alerts("id = 1")


def test_late_hub_events_update_and_retract_joint_stockout(spark, tmp_path, output):
    network = Network()
    _, item_id, offer_id = network.stocked_product()
    network.store_levels(item_id, (5, 0))
    network.hub_levels(offer_id, (1, 0), (3, -1), (5, 9))
    tables = Tables.from_folder(spark, network.write(tmp_path / "input"))
    landing_dir = str(tmp_path / "landing")
    joint_stockouts = JointStockouts(tables, output)
    feeds.write_delivery(tables.stock_history, landing_dir, "stock_history")
    for hub_id, expected in {1: [1], 2: [2], 3: []}.items():
        feeds.write_delivery(
            tables.hub_history.where(col("id") == hub_id), landing_dir, "hub_history"
        )
        joint_stockouts.catch_up(landing_dir)
        assert [row.hub_id for row in joint_stockouts.read().collect()] == expected


def test_late_tick_merges_two_runs(spark, tmp_path, output):
    network = Network()
    for minutes, flag in ((0, "ab"), (40, "ab"), (20, "instant"), (40, "instant")):
        network.add(
            "oos_ticks",
            id_productitem=1,
            date_tick=day(1) + timedelta(minutes=minutes),
            **{flag: True},
        )
    tables = Tables.from_folder(spark, network.write(tmp_path / "input"))
    landing_dir = str(tmp_path / "landing")
    runs = TickRuns(tables, output)
    for flag, expected in {
        "ab": [(0, 15, 1), (40, 55, 1)],
        "instant": [(0, 55, 3)],
    }.items():
        feeds.write_delivery(tables.oos_ticks.where(flag), landing_dir, "oos_ticks")
        runs.catch_up(landing_dir)
        rows = runs.read().collect()
        assert (
            sorted(
                (row.run_start.minute, row.run_end.minute, row.n_times) for row in rows
            )
            == expected
        )


def test_interrupted_replay_resumes_and_totals_three_batches(
    messy, messy_folder, output
):
    with stopped_at_commit(2):
        LiveSupply(messy, output).replay()
    restarted_table = LiveSupply(messy, output)
    assert_same_rows(
        restarted_table.replay(),
        run_reference_query(messy_folder, "stream_supply_completeness"),
    )
    assert restarted_table.has_merged(2) and not restarted_table.has_merged(3)


def test_repeated_replay_ingests_new_rows_and_rejects_other_changes(
    messy, messy_folder, output
):
    initial_tables = messy.replace(
        oos_ticks=messy.oos_ticks.where("id_productitem % 3 > 0 OR ab").distinct()
    )
    HourlyTickMinutes(initial_tables, output).replay(n_deliveries=2)
    expected = run_reference_query(messy_folder, "stream_tick_minutes_hourly")
    assert_same_rows(HourlyTickMinutes(messy, output).replay(), expected)
    with pytest.raises(ValueError, match="lacks rows"):
        HourlyTickMinutes(initial_tables, output).replay()
    with pytest.raises(ValueError, match="has changed"):
        HourlyTickMinutes(
            messy.replace(product_items=messy.product_items.where("id > 1")), output
        ).replay()


def test_table_following_feed_rejects_replay(messy, messy_folder, tmp_path, output):
    landing_dir = str(tmp_path / "landing")
    feeds.write_delivery(messy.supply_plan, landing_dir, "supply_plan")
    cli.main(
        [
            "follow",
            "supply_completeness",
            "--input",
            messy_folder,
            "--landing",
            landing_dir,
            "--output",
            output,
        ]
    )
    live_table = LiveSupply(messy, output)
    assert_same_rows(
        live_table.read(),
        run_reference_query(messy_folder, "stream_supply_completeness"),
    )
    with pytest.raises(FileExistsError):
        live_table.replay()
