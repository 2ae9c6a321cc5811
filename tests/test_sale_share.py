"""Tests for the on-sale share, with expected results calculated by hand.

The window has ten days and the network two stores, so a day on sale in one store adds five percentage points. A tick
represents 0.104% of the window, which is rounded per store before averaging.
"""

from dataclasses import dataclass

import pytest
from pyspark.errors import PySparkException

from shelfwatch import Tables, TimeWindow
from shelfwatch.plans import sale_share, table_functions
from tests.compare import assert_same_rows, run_reference_query
from tests.networks import Network, day

WINDOW = TimeWindow(day(1), day(11))
SQL_WINDOW = "TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-01-11'"


@dataclass
class Case:
    """Sale intervals in days, expected shares, and the ticks' ``ab`` flags for an active and a closed store."""

    sales: tuple
    pv_ab: float
    pv: float | None = None
    ticks: tuple = ()
    closed_store_ticks: tuple = ()


CASES = {
    "never on sale": Case((), pv_ab=0),
    "inside the window": Case(((2, 7),), pv_ab=25),
    "carried in": Case(((-9, 3),), pv_ab=10),
    "still open": Case(((-9, None),), pv_ab=50),
    "carried in and ending exactly with the window": Case(((-9, 11),), pv_ab=0),
    "started inside and ending exactly with the window": Case(((9, 11),), pv_ab=10),
    "outside": Case(((-9, 1), (11, 20), (12, None)), pv_ab=0),
    "repeats add up beyond 100": Case(((0, 20),) * 3, pv_ab=150),
    "a reversed interval subtracts": Case(((7, 6),), pv_ab=-5),
    "even one around the whole window": Case(((12, 0),), pv_ab=-60),
    "a half rounds up": Case(((2, 2.201),), pv_ab=1.01),
    "a negative half rounds down": Case(((2.201, 2),), pv_ab=-1.01),
    "ticks are subtracted": Case(((2, 7),), pv_ab=25, pv=24.95, ticks=(True,)),
    "the difference is rounded again": Case(
        ((2, 7),), pv_ab=25, pv=24.9, ticks=(True, True)
    ),
    "a tick without a flag is still a tick": Case(
        ((2, 7),), pv_ab=25, pv=25, ticks=(None, False)
    ),
    "ticks of a closed store count": Case(
        ((2, 7),), pv_ab=25, pv=24.95, closed_store_ticks=(True,)
    ),
    "the remainder is never negative": Case((), pv_ab=0, pv=0, ticks=(True,)),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    network = Network()
    closed_store = network.add("store_points", isactive=False)
    for name, case in CASES.items():
        product, item, _ = network.stocked_product(name)
        for start, end in case.sales:
            date_end = None if end is None else day(end)
            network.add(
                "sale_history",
                id_productitem=item,
                date_start=day(start),
                date_end=date_end,
            )
        for tick_item, flags in (
            (item, case.ticks),
            (network.item(product, closed_store), case.closed_store_ticks),
        ):
            for flag in flags:
                network.add(
                    "oos_ticks", id_productitem=tick_item, date_tick=day(1), ab=flag
                )
        network.add("oos_ticks", id_productitem=item, date_tick=WINDOW.end, ab=True)
    return network.write(tmp_path_factory.mktemp("cases"))


@pytest.fixture(scope="module")
def tables(spark, folder) -> Tables:
    tables = Tables.from_folder(spark.newSession(), folder)
    table_functions.register(tables)
    return tables


@pytest.fixture(scope="module", params=["data_frames", "table_function", "definition"])
def shares(request, tables, folder) -> dict[str, tuple]:
    if request.param == "data_frames":
        result = sale_share.sale_share_report(tables, WINDOW).toArrow()
    elif request.param == "table_function":
        result = tables.spark.sql(f"FROM sale_share_report({SQL_WINDOW})").toArrow()
    else:
        result = run_reference_query(folder, "sale_share_report", WINDOW)
    return {
        row["name_product"]: (row["pv_ab"], row["pv"]) for row in result.to_pylist()
    }


@pytest.mark.parametrize("name", CASES)
def test_sale_share_matches_expected(shares, name):
    assert shares[name] == (CASES[name].pv_ab, CASES[name].pv)


def test_non_hour_aligned_window_drops_carried_in_sales_and_allows_negative_duration(
    spark, tmp_path
):
    network = Network()
    _, item, _ = network.stocked_product()
    for start in (day(-9), day(11 + 15 / 1440)):
        network.add("sale_history", id_productitem=item, date_start=start)
    window = TimeWindow.parse("2024-01-01 00:30", "2024-01-11 00:30")
    durations_df = sale_share.sale_interval_seconds(
        Tables.from_folder(spark, network.write(tmp_path)), window
    )
    assert [row.sale_seconds for row in durations_df.collect()] == [-900]


def test_product_filter_selects_rows_without_changing_values(tables):
    expected = (
        sale_share.sale_share_report(tables, WINDOW)
        .where("id_product IN (2, 13)")
        .toArrow()
    )
    assert_same_rows(
        sale_share.sale_share_report(tables, WINDOW, [2, 13, 999]), expected
    )
    assert_same_rows(
        tables.spark.sql(f"FROM sale_share_report({SQL_WINDOW}, array(2, 13, 999))"),
        expected,
    )


@pytest.mark.parametrize(
    "arguments",
    ["", "TIMESTAMP_NTZ '2024-01-01'", "date_to => TIMESTAMP_NTZ '2024-01-11'"],
)
def test_table_functions_return_defaults_when_window_bound_is_missing(
    tables, arguments
):
    from_clause = f"availability_score({arguments}) JOIN sale_share_report({arguments}) USING (id_product)"
    result_df = tables.spark.sql(f"SELECT psb, pv_ab, pv FROM {from_clause}")
    assert list(map(tuple, result_df.collect())) == [(100, 0, None)] * len(CASES)


@pytest.mark.parametrize("function", ["availability_score", "sale_share_report"])
def test_table_functions_reject_empty_window(tables, function):
    with pytest.raises(PySparkException, match="positive length"):
        tables.spark.sql(
            f"FROM {function}(TIMESTAMP_NTZ '2024-01-05', TIMESTAMP_NTZ '2024-01-05')"
        ).collect()
