"""Tests for the availability_score SQL table function: data skew, shuffle volume and correctness at any slice size."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfwatch import Tables, TimeWindow, limits
from shelfwatch.plans import table_functions
from shelfwatch.plans.availability import availability_score
from tests.compare import assert_same_rows, run_reference_query
from tests.networks import MessyNetwork, Network, day
from tests.plans import count_shuffle_rows_per_task

WINDOW = TimeWindow(day(1), day(11))
N_PRODUCTS, N_EVENTS = 200, 90_000


def query_availability_score(tables: Tables, window: TimeWindow) -> DataFrame:
    table_functions.register(tables)
    return tables.spark.sql(
        f"FROM availability_score(TIMESTAMP_NTZ '{window.start}', TIMESTAMP_NTZ '{window.end}')"
    )


def create_session_with_max_key_length(
    spark: SparkSession, longest_key: int
) -> SparkSession:
    session = spark.newSession()
    session.conf.set(limits.MAX_ROWS_PER_KEY.setting, str(longest_key))
    return session


@pytest.fixture(scope="module")
def with_hot_item(spark, tmp_path_factory) -> Tables:
    """Generate ten days of skewed store events: a third belong to item 1, and about 5% report zero stock."""
    network = Network()
    folder = tmp_path_factory.mktemp("hot")
    for _ in range(N_PRODUCTS):
        network.hub_levels(network.stocked_product()[2], (0, 5), (3, 0), (7.5, 5))
    session = create_session_with_max_key_length(spark, longest_key=2_000)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.range(N_EVENTS, numPartitions=2).selectExpr(
        "id",
        f"if(id % 3 = 0, 1, 1 + id % {N_PRODUCTS}) AS id_productitem",
        f"TIMESTAMP_NTZ '{WINDOW.start}' + INTERVAL 9.6 SECONDS * id AS date_event",
        "1 AS id_type",
        "if(pmod(hash(id), 20) = 0, 0, 5) AS instock_count",
    ).write.parquet(f"{folder}/events")
    tables = Tables.from_folder(session, network.write(folder))
    return tables.replace(stock_history=session.read.parquet(f"{folder}/events"))


def test_hot_key_is_split_and_events_are_shuffled_once(with_hot_item):
    scores_df = query_availability_score(with_hot_item, WINDOW)
    rows_per_task = count_shuffle_rows_per_task(with_hot_item.spark, scores_df.collect)
    assert max(rows_per_task) < N_EVENTS / 8
    assert N_EVENTS < sum(rows_per_task) < 1.5 * N_EVENTS
    assert_same_rows(scores_df, availability_score(with_hot_item, WINDOW))


def test_history_before_window_is_not_shuffled(with_hot_item):
    scores_df = query_availability_score(with_hot_item, TimeWindow(day(10), day(11)))
    assert (
        sum(count_shuffle_rows_per_task(with_hot_item.spark, scores_df.collect))
        < N_EVENTS / 4
    )


@pytest.mark.parametrize(
    ("seed", "longest_key", "start"), [(2, 100, 8), (3, 200, 30), (4, 3, 61)]
)
def test_scores_match_reference_for_any_slice_size(
    spark, tmp_path, monkeypatch, seed, longest_key, start
):
    monkeypatch.setattr(table_functions, "BURST_FACTOR", 2)
    folder = MessyNetwork(seed).write(tmp_path)
    window = TimeWindow(day(start), day(start + 20.5))
    scores_df = query_availability_score(
        Tables.from_folder(
            create_session_with_max_key_length(spark, longest_key), folder
        ),
        window,
    )
    assert_same_rows(
        scores_df, run_reference_query(folder, "availability_score", window)
    )
