import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shelfwatch import Tables
from shelfwatch.cli import QUERIES
from shelfwatch.sources import feeds, stored, workspace
from shelfwatch.sources.files import Folder
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.stored import KeyedTable, PartitionedTable, SnapshotTable
from shelfwatch.sources.tables import SchemaError
from tests.compare import assert_same_rows
from tests.faults import stopped_at_commit
from tests.networks import Network


def test_schema_check_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    tables = Tables.from_folder(spark, Network().write(tmp_path))
    tables.check(SCHEMAS)
    pq.write_table(
        pa.table({"id": ["1"], "remark": ["extra columns are fine"]}),
        tmp_path / "providers.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="^providers.id is string, not bigint; providers.isactive is missing$",
    ):
        Tables.from_folder(spark, str(tmp_path)).check(SCHEMAS)


@pytest.mark.parametrize(
    "name", ["store_outage_episodes", "demand_forecast", "approx_network_availability"]
)
def test_query_fails_on_missing_column(spark, tmp_path, name):
    folder = Network().write(tmp_path)
    history_path = tmp_path / "stock_history.parquet"
    pq.write_table(
        pq.read_table(history_path).drop_columns("instock_count"), history_path
    )
    with pytest.raises(SchemaError, match="stock_history.instock_count is missing"):
        QUERIES[name](spark, folder)


def test_tables_load_from_catalog(spark, messy):
    messy.store_points.createOrReplaceGlobalTempView("store_points")
    tables = Tables.from_catalog(spark, "global_temp")
    tables.check(["store_points"])
    assert_same_rows(tables.store_points, messy.store_points)


@pytest.mark.parametrize("name", feeds.DELIVERY_ORDER)
def test_deliveries_contain_each_row_exactly_once(messy, name):
    boundaries = feeds.compute_delivery_boundaries(messy, name, 4)
    deliveries = [
        delivery.toArrow() for delivery in feeds.in_deliveries(messy, name, boundaries)
    ]
    assert len(deliveries) == 4
    assert all(delivery.num_rows for delivery in deliveries)
    assert_same_rows(pa.concat_tables(deliveries), getattr(messy, name))


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_folder_path(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_create_text_does_not_overwrite_existing_file(spark, output):
    folder = Folder(spark, output)
    folder.create_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "première"


def test_snapshot_replace_is_atomic(spark, output):
    table = SnapshotTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot_df = table.replace(spark.range(3), edition=1)
    with stopped_at_commit(1):
        table.replace(spark.range(5), edition=2)
    assert (table.read().count(), table.notes()) == (3, {"edition": 1})

    table.replace(spark.range(7), edition=3)
    assert (table.read().count(), table.notes()) == (7, {"edition": 3})
    assert first_snapshot_df.count() == 3
    assert pq.read_table(table.current_folder()).num_rows == 7
    assert {*table.unused_folders()} == {*map(str, Path(output).glob("write=*"))} - {
        table.current_folder()
    }


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, output):
    monday, tuesday, wednesday, thursday = (
        date(2024, 1, day_number) for day_number in (1, 2, 3, 4)
    )
    schema = "day date, value int"
    table = PartitionedTable(spark, output, "day", schema)
    assert table.read().isEmpty()
    table.replace(
        spark.createDataFrame([(monday, 1), (tuesday, 2), (wednesday, 3)], schema)
    )
    table.replace_partitions(
        spark.createDataFrame([(tuesday, 20)], schema), [tuesday, wednesday]
    )
    assert dict(table.read().collect()) == {monday: 1, tuesday: 20}
    assert table.missing([monday, wednesday, thursday]) == [thursday]


@pytest.mark.parametrize("is_divided", [False, True])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, output, monkeypatch, is_divided
):
    monkeypatch.setattr(stored, "MAX_UPSERTS", 2)
    rng, expected = random.Random(2), {}
    table = KeyedTable(
        spark,
        output,
        ["key"],
        "key int, value int",
        col("key") % 4 if is_divided else None,
    )
    for batch_id in range(7):
        keys = rng.sample(range(9), 5)
        changes = [
            (key, rng.choice([None, batch_id]), rng.choice([True, False, None]))
            for key in keys
        ]
        table.upsert(
            spark.createDataFrame(changes, "key int, value int, gone boolean"),
            remove=col("gone"),
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert table.unused_folders()


def test_keyed_table_compaction_preserves_files_of_untouched_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UPSERTS", 0)
    table = KeyedTable(spark, output, ["id"], "id bigint", col("id") % 3)
    table.upsert(spark.range(9))
    untouched_files = table.read(lambda partition: partition == "2").inputFiles()
    table.upsert(spark.range(9).where("id % 3 = 0 OR id = 1"), remove=lit(True))
    assert sorted(row.id for row in table.read().collect()) == [2, 4, 5, 7, 8]
    assert (
        set(untouched_files) < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 2
    )
