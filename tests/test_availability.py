"""Tests for the availability score against hand-calculated cases.

The window spans ten days and the network has two stores, of which only the first carries the product. Each lost
day therefore lowers the score by five points.
"""

import itertools
from dataclasses import dataclass

import pytest

from shelfwatch import Tables, TimeWindow, limits
from shelfwatch.functions.clock import DAY
from shelfwatch.plans import availability, sale_share, stock_logs, table_functions
from shelfwatch.plans.availability import (
    AvailabilityCalculator,
    availability_breakdown,
    availability_score,
)
from shelfwatch.reporting_calendar import REPORT_WINDOW
from tests.compare import assert_same_rows, run_reference_query
from tests.networks import Network, day
from tests.plans import recorded_queries, count_shuffle_rows_per_task

WINDOW = TimeWindow(day(1), day(11))
ALWAYS_OUT_OF_STOCK = ((-5, 0),)


@dataclass
class Case:
    """Store and hub events as (day, stock level) pairs in insertion order, with the expected number of lost days."""

    store: tuple
    hub: tuple
    lost_days: float
    # Pack weights, in grams, of additional store items and additional offers.
    more_items: tuple = ()
    more_offers: tuple = ()


CASES = {
    "both out for a while": Case(((2, 0), (6, 5)), ((4, 0), (8, 5)), lost_days=2),
    "only the hub is out": Case(((0, 5),), ((4, 0), (8, 5)), lost_days=0),
    "only the store is out": Case(((2, 0), (6, 5)), ((0, 5),), lost_days=0),
    "outages that touch": Case(((2, 0), (4, 5)), ((4, 0), (8, 5)), lost_days=0),
    "out since before the window": Case(((-12, 0),), ALWAYS_OUT_OF_STOCK, lost_days=10),
    "out until events in the window": Case(
        ((-12, 0), (3, 5), (4, 5)), ALWAYS_OUT_OF_STOCK, lost_days=2
    ),
    "out beyond the window": Case(((9, 0), (20, 5)), ALWAYS_OUT_OF_STOCK, lost_days=2),
    "a negative level is out": Case(
        ((2, -3), (3, 5)), ALWAYS_OUT_OF_STOCK, lost_days=1
    ),
    "no hub history counts as out": Case(((2, 0), (5, 5)), (), lost_days=3),
    "no store history hides the hub's stock": Case((), ((0, 5),), lost_days=10),
    "no store history meets a logged hub outage": Case(
        (), ((0, 5), (4, 0), (8, 5)), lost_days=4
    ),
    "history that starts after the window is none": Case(
        ((11, 5),), ((0, 5),), lost_days=10
    ),
    "an unknown level ends an outage": Case(
        ((2, 0), (3, None)), ALWAYS_OUT_OF_STOCK, lost_days=1
    ),
    "an unknown level from before the window is out": Case(
        ((1, None),), ALWAYS_OUT_OF_STOCK, lost_days=10
    ),
    "an outage ending at the start prevents that": Case(
        ((0, 0), (1, None)), ALWAYS_OUT_OF_STOCK, lost_days=0
    ),
    "a reversed interval is empty": Case(
        ((6, 0), (3, 5)), ALWAYS_OUT_OF_STOCK, lost_days=0
    ),
    "a late event makes outages overlap": Case(
        ((2, 0), (6, 5), (4, 0), (7, 5)), ALWAYS_OUT_OF_STOCK, lost_days=7
    ),
    "the last event goes by count, not by time": Case(
        ((-9, 5), (-2, 0), (-4, 5)), ALWAYS_OUT_OF_STOCK, lost_days=0
    ),
    "a future event shifts the last one": Case(
        ((30, 5), (-2, 0), (-4, 5)), ALWAYS_OUT_OF_STOCK, lost_days=10
    ),
    "equal hub intervals count once": Case(
        ALWAYS_OUT_OF_STOCK, ((2, 0), (5, 9), (2, 0), (5, 9)), lost_days=3
    ),
    "so do those equal up to the window's end": Case(
        ALWAYS_OUT_OF_STOCK, ((8, 0), (15, 9), (8, 0)), lost_days=3
    ),
    "equal store intervals count twice": Case(
        ((2, 0), (5, 9), (2, 0), (5, 9)), ALWAYS_OUT_OF_STOCK, lost_days=6
    ),
    "a second item doubles": Case(
        ((2, 0), (6, 5)), ((4, 0), (8, 5)), lost_days=4, more_items=(1000,)
    ),
    "the largest quantum decides": Case(
        ((2, 2), (3, 3)), ALWAYS_OUT_OF_STOCK, lost_days=2, more_items=(2500,)
    ),
    "each quantum is presumed out on its own": Case(
        (), ALWAYS_OUT_OF_STOCK, lost_days=10, more_items=(0,)
    ),
    "equal hub quanta count once": Case(
        ((2, 0), (3, 5)), ALWAYS_OUT_OF_STOCK, lost_days=1, more_offers=(1000,)
    ),
    "an unknown hub quantum counts besides": Case(
        ((2, 0), (3, 5)), ALWAYS_OUT_OF_STOCK, lost_days=2, more_offers=(None,)
    ),
    "the score can be negative": Case(
        ALWAYS_OUT_OF_STOCK,
        ALWAYS_OUT_OF_STOCK,
        40,
        more_items=(500,),
        more_offers=(500,),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    network = Network()
    for name, case in CASES.items():
        product, item, offer = network.stocked_product(name)
        network.store_levels(item, *case.store)
        network.hub_levels(offer, *case.hub)
        for grams in case.more_items:
            network.item(product, 1, dimensiontype=1, id_wunit=2, weight=grams)
        for grams in case.more_offers:
            network.offer(product, stock_dimensiontype=1, id_wunit=2, weight=grams)
    return network.write(tmp_path_factory.mktemp("cases"))


@pytest.fixture(
    scope="module",
    params=["data_frames", "table_function", "sliced_table_function", "definition"],
)
def scores(request, spark, folder) -> dict[str, float]:
    if request.param == "sliced_table_function":
        spark = spark.newSession()
        spark.conf.set(limits.MAX_ROWS_PER_KEY.setting, "1")
    tables = Tables.from_folder(spark, folder)
    if request.param == "data_frames":
        result = availability_score(tables, WINDOW).toArrow()
    elif request.param.endswith("table_function"):
        table_functions.register(tables)
        result = spark.sql(
            "FROM availability_score(TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-01-11')"
        ).toArrow()
    else:
        result = run_reference_query(folder, "availability_score", WINDOW)
    return {row["name_product"]: row["psb"] for row in result.to_pylist()}


@pytest.mark.parametrize("name", CASES)
def test_score_matches_expected_lost_days(scores, name):
    assert scores[name] == pytest.approx(100 - 5 * CASES[name].lost_days, abs=1e-12)


def test_table_function_is_lazy_and_reads_latest_data(spark, folder, tmp_path):
    session = spark.newSession()
    source = Tables.from_folder(session, folder)
    session.sql(f"CREATE DATABASE growing LOCATION '{tmp_path}'")
    to_append = ("stock_history", "hub_history", "product_items")
    for name in {*availability.INPUTS, *sale_share.INPUTS}:
        getattr(source, name).where(
            "id % 3 = 0" if name in to_append else "TRUE"
        ).write.saveAsTable(f"growing.{name}")

    with recorded_queries(session) as plans:
        table_functions.register(Tables.from_catalog(session, "growing"))
    assert not [plan for plan in plans if "FileScan" in plan]
    for remainder, name in itertools.product((1, 2), to_append):
        getattr(source, name).where(f"id % 3 = {remainder}").write.insertInto(
            f"growing.{name}"
        )
    scores_df = session.sql(
        "FROM availability_score(TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-01-11')"
    )
    assert_same_rows(
        scores_df, availability_score(Tables.from_catalog(session, "growing"), WINDOW)
    )


def test_counts_reversed_intervals(spark, folder):
    calculator = AvailabilityCalculator(
        Tables.from_folder(spark, folder), WINDOW.whole()
    )
    assert calculator.count_reversed_intervals() == {"store": 1, "hub": 0}


def test_daily_period_score_matches_single_day_window(spark, folder):
    tables = Tables.from_folder(spark, folder)
    period_df = (
        AvailabilityCalculator(tables, WINDOW.by(DAY)).scores().where("period = 4")
    )
    single_day_df = AvailabilityCalculator(
        tables, TimeWindow(day(5), day(6)).whole()
    ).scores()
    assert_same_rows(period_df.drop("period"), single_day_df.drop("period"))


def test_full_and_zero_availability_scores_are_exact(spark, tmp_path):
    network = Network()
    _, item, _ = network.stocked_product()
    network.store_levels(item, (0, 5))
    product_without_history, _, _ = network.stocked_product()
    for store in (2, network.add("store_points", isactive=True)):
        network.item(product_without_history, store)
    window = TimeWindow.parse("2024-01-01 00:00:00.000001", "2024-02-07 03:04:05.7")
    scores_df = availability_score(
        Tables.from_folder(spark, network.write(tmp_path)), window
    )
    assert sorted(row.psb for row in scores_df.collect()) == [0.0, 100.0]


@pytest.mark.parametrize("start", [61, 200])
def test_history_compaction_preserves_results(strained_spark, messy_folder, start):
    tables = Tables.from_folder(strained_spark, messy_folder)
    window = TimeWindow(day(start), day(start + 3))
    assert stock_logs.read_log_since(
        tables, "stock_history", window.start
    ).count() < tables.row_count("stock_history")
    expected = run_reference_query(messy_folder, "availability_breakdown", window)
    assert_same_rows(availability_breakdown(tables, window), expected)


def test_scores_are_bitwise_identical_across_partition_counts(spark, messy_folder):
    def collect_scores(n_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(n_partitions))
        session.conf.set("spark.sql.adaptive.enabled", "false")
        return sorted(
            availability_score(
                Tables.from_folder(session, messy_folder), WINDOW
            ).collect()
        )

    assert collect_scores(1) == collect_scores(37)


def test_daily_scores_do_not_shuffle_fully_in_stock_days(spark, tmp_path):
    network, n_stores, n_days = Network(), 40, 50
    product, item, _ = network.stocked_product()
    network.store_levels(item, (0, 5), (10, 0), (11, 5))
    for store in (
        2,
        *[network.add("store_points", isactive=True) for _ in range(n_stores - 2)],
    ):
        network.store_levels(
            network.item(product, store),
            *[(day_number + 0.5, 5) for day_number in range(n_days)],
        )
    tables = Tables.from_folder(spark, network.write(tmp_path))
    scores = {}

    def run_query() -> None:
        daily_df = availability.availability_daily(
            tables, TimeWindow(day(1), day(1 + n_days))
        )
        scores.update(daily_df.select("score_day", "psb").collect())

    # The log is shuffled once. All other shuffles total less than one row per product-store pair per day.
    assert (
        sum(count_shuffle_rows_per_task(spark, run_query))
        < len(network.rows["stock_history"]) + n_stores * n_days
    )
    assert scores == {
        day(day_number).date(): 97.5 if day_number == 10 else 100
        for day_number in range(1, 1 + n_days)
    }


def test_daily_scores_match_reference_for_unsliced_timelines_with_late_events(
    messy, messy_folder
):
    expected = run_reference_query(messy_folder, "availability_daily")
    assert_same_rows(availability.availability_daily(messy, REPORT_WINDOW), expected)
