"""Tests for the purchase multiplier against hand-calculated cases."""

from datetime import date
from functools import partial

import pytest

from shelfwatch import Tables
from shelfwatch.plans import correction, supply
from shelfwatch.plans.correction import CorrectionRule
from shelfwatch.reporting_calendar import RUN_WINDOW
from tests.networks import Network, day

INPUT_SCHEMA = (
    "psb double, supply double, pwo_total double, rpr double, shelf_days double"
)

# Maps input values, in INPUT_SCHEMA order, to the expected (multiplier, reason).
CASES = {
    (80.0, 100.0, 5.0, 100.0, 365.0): (1.25, "ratio"),
    (100.0, 50.0, 5.0, 100.0, 365.0): (0.5, "ratio"),
    (-50.0, 100.0, 5.0, 100.0, 365.0): (-2, "ratio"),
    (50.0, 100.0, 5.0, 100.0, 2.0): (2, "ratio"),
    (20.0, 100.0, 5.0, 100.0, 2.0): (2, "capped"),
    (20.0, 100.0, 5.0, 100.0, 10.0): (2.5, "capped"),
    (20.0, 100.0, 5.0, 100.0, 30.0): (3, "capped"),
    (20.0, 100.0, 5.0, 100.0, 365.0): (3.5, "capped"),
    (20.0, 100.0, 5.0, 100.0, None): (3.5, "capped"),
    (80.0, 100.0, 10.0, None, 365.0): (1.25, "ratio"),
    (80.0, 100.0, 15.0, 200.0, 365.0): (1.25, "ratio"),
    (80.0, 100.0, 12.0, 199.9, 365.0): (1, "rule_off"),
    (80.0, 100.0, 15.1, 900.0, 365.0): (1, "rule_off"),
    (80.0, 100.0, 12.0, None, 365.0): (1, "rule_off"),
    (None, 100.0, None, 900.0, 365.0): (1, "rule_off"),
    (0.0, 100.0, 5.0, 100.0, 365.0): (1, "zero_input"),
    (None, 0.0, 5.0, 100.0, 365.0): (1, "zero_input"),
    (None, 100.0, 5.0, 100.0, 365.0): (None, "no_score"),
}


def test_computes_multiplier_and_reason(spark):
    rows = correction.with_multiplier(
        spark.createDataFrame(list(CASES), INPUT_SCHEMA)
    ).collect()
    assert {row[:5]: (row.k, row.reason) for row in rows} == CASES


def test_custom_rule_overrides_limits_and_caps(spark):
    rule = CorrectionRule(pwo_limit=20, usable_day_limits=(100,), caps=(1.5, 4))
    input_df = spark.createDataFrame(
        [(20.0, 100.0, 18.0, 0.0, days) for days in (30.0, 365.0)], INPUT_SCHEMA
    )
    assert [row.k for row in correction.with_multiplier(input_df, rule).collect()] == [
        1.5,
        4,
    ]


def test_converts_shelf_life_to_days_and_assigns_cap(spark, tmp_path):
    cases = {
        (8, 2**31 - 1): (365 * (2**31 - 1), 3.5),
        (9, 6): (182.5, 3.5),
        (10, 3): (3, 2),
        (12, 37): (37, 3),
        (11, 90): (3.75, 2.5),
        (11, 450): (18.75, 3),
        (11, 900): (37.5, 3.5),
        (10, None): (None, 3.5),
        (13, 1): (9999, 3.5),
        (None, None): (9999, 3.5),
    }
    network = Network()
    for product, (unit, shelf_life) in enumerate(cases):
        network.add(
            "storage_conditions",
            id_product=product,
            id_shelflifewunit=unit,
            shelflife=shelf_life,
        )
    result_df = correction.shelf_life_days(
        Tables.from_folder(spark, network.write(tmp_path))
    ).orderBy("id_product")
    assert [(row.shelf_days, row.cap) for row in result_df.collect()] == list(
        cases.values()
    )


def test_supply_sums_skip_nulls_independently(spark, tmp_path):
    network = Network()
    add_order_line = partial(
        network.add, "supply_plan", id_product=1, date_due=RUN_WINDOW.start
    )
    add_order_line(fact=6, purchase_nominal=2, package_count=4, count_original=1)
    add_order_line(purchase_nominal=5, count_original=4)
    add_order_line(fact=3)
    add_order_line(fact=99, count_original=1, date_due=RUN_WINDOW.end)
    add_order_line(
        fact=3, purchase_nominal=0, package_count=4, count_original=9, id_product=2
    )
    result_df = supply.supply_completeness(
        Tables.from_folder(spark, network.write(tmp_path)), RUN_WINDOW
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, 12, 9, 75), (2, 0, 3, None)]


def test_correction_requests_render_update_statements(spark, tmp_path):
    network = Network()
    for events in ([(0, 5)], [(0, 0)]):
        network.store_levels(network.stocked_product()[1], *events)
    network.add("supply_plan", id_product=2, date_due=day(10), fact=5, count_original=8)
    for product in (1, 2, 77):
        network.add(
            "weekly_dataset",
            id_product=product,
            run_date=date(2024, 1, 15),
            pwo_total=1,
        )
    requests_df = correction.correction_requests(
        Tables.from_folder(spark, network.write(tmp_path)), date(2024, 1, 15)
    )
    assert [row.request for row in requests_df.orderBy("id_product").collect()] == [
        "update tdistributionproviderproducts set purchase_correctioncoef = 1 where id_product = 1;",
        "update tdistributionproviderproducts set purchase_correctioncoef = 1.25 where id_product = 2;",
        "update tdistributionproviderproducts set purchase_correctioncoef =  where id_product = 77;",
    ]


def test_rejects_run_dates_on_different_weekdays():
    with pytest.raises(ValueError, match="same day of the week"):
        correction.get_run_weeks([date(2024, 1, 15), date(2024, 1, 17)])
