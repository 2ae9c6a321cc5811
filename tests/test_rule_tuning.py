"""Tests for correction rule tuning, checked against a brute-force grid search."""

import random
from datetime import timedelta
from itertools import combinations_with_replacement, product

import pytest

from shelfwatch.models import queries, rule_tuning
from shelfwatch.models.rule_tuning import ParameterGrid
from shelfwatch.plans.correction import STANDARD_RULE, CorrectionRule
from shelfwatch.plans.movements import RECEIPT, SALE
from shelfwatch.sources.stored import SnapshotTable
from tests.compare import assert_same_rows, run_reference_query
from tests.networks import Network, day

EXAMPLE_SCHEMA = (
    "gain double, k_applied double, pwo_total double, rpr double, shelf_days double"
)
SHELF_LIFE_BANDS = {2.0: 0, 10.0: 1, 30.0: 2, 365.0: 3, None: 3}


def compute_rule_gain(rule: CorrectionRule, examples: list[tuple]) -> float:
    return sum(
        gain
        for gain, multiplier, pwo, rpr, shelf_days in examples
        if multiplier <= rule.caps[SHELF_LIFE_BANDS[shelf_days]]
        and (
            pwo <= rule.pwo_limit
            or (
                pwo <= rule.relaxed_pwo_limit
                and rpr is not None
                and rpr >= rule.high_rpr
            )
        )
    )


@pytest.mark.parametrize("seed", range(3))
def test_tuned_rule_maximizes_gain(spark, seed):
    choice = random.Random(seed).choice
    grid = ParameterGrid((0, 5, 10, 15), (0, 200, 300), (1.0, 1.5, 2.0, 3.5))
    values = (
        [-3.0, -1.25, 0.5, 3.5],
        [1.2, 1.5, 2.0, 3.0, 9.0],
        [-1.0, 5.0, 9.9, 15.0, 16.0],
        [-5.0, 0.0, 200.0, None],
    )
    examples = [
        (*map(choice, values), choice(list(SHELF_LIFE_BANDS))) for _ in range(80)
    ]
    rules = [
        CorrectionRule(*limits, high_rpr, caps=caps)
        for limits, high_rpr in product(
            combinations_with_replacement(grid.pwo_limits, 2), grid.high_rprs
        )
        for caps in combinations_with_replacement(grid.caps, 4)
    ]
    best_rule = rule_tuning.find_best_rule(
        spark.createDataFrame(examples, EXAMPLE_SCHEMA), grid
    )
    assert best_rule in rules
    assert (
        compute_rule_gain(best_rule, examples)
        == max(compute_rule_gain(rule, examples) for rule in rules)
        > 0
    )


def test_tuning_changes_only_parameters_that_improve_gain(spark):
    examples_df = spark.createDataFrame(
        [(1.0, 1.5, 3.0, None, 2.0), (-2.0, 1.6, 3.0, None, 2.0)], EXAMPLE_SCHEMA
    )
    assert rule_tuning.find_best_rule(examples_df) == CorrectionRule(
        caps=(1.5, 2.5, 3.0, 3.5)
    )
    assert rule_tuning.find_best_rule(examples_df.limit(0)) == STANDARD_RULE


def test_gains_match_reference_and_rule_can_be_loaded(spark, medium_folder, output):
    report_df = queries.correction_rule_tuning(spark, medium_folder, output=output)
    gains_df = report_df.select("n_examples", "current_gain", "tuned_gain").distinct()
    assert_same_rows(gains_df, run_reference_query(medium_folder, "gains_of_rules"))
    rows = {row.parameter: row for row in report_df.collect()}
    rule = rule_tuning.load_rule(spark, output)
    assert rows["pwo_limit"].n_examples > 0
    assert (rows["pwo_limit"].current_value, rows["pwo_limit"].tuned_value) == (
        10,
        rule.pwo_limit,
    )
    assert (rows["cap_4"].current_value, rows["cap_4"].tuned_value) == (
        3.5,
        rule.caps[-1],
    )


def test_tuning_recovers_synthetic_effect_from_raw_tables(spark, tmp_path, output):
    """Larger orders shorten the next week's outage, but short-shelf-life products spoil at multipliers above 1.5."""
    network = Network()
    for shelf_days, multiplier, pwo_total in product(
        (2, 10, 30, 365), (1.0, 1.5, 2.0, 4.0, 40.0), (1.0, 21.0)
    ):
        product_id, item_id, _ = network.stocked_product()
        network.add(
            "storage_conditions",
            id_product=product_id,
            id_shelflifewunit=10,
            shelflife=shelf_days,
        )
        network.add(
            "applied_corrections",
            id_product=product_id,
            run_date=day(8).date(),
            k_applied=multiplier,
        )
        for monday, waste in (
            (8, 0),
            (15, 90 * (shelf_days == 2 and multiplier > 1.5)),
        ):
            network.add(
                "weekly_dataset",
                id_product=product_id,
                run_date=day(monday).date(),
                pwo_total=pwo_total + waste,
            )
        for hours, type_id, level in (
            (-500, RECEIPT, 9),
            (2, SALE, 0),
            (2 + 120 / multiplier, RECEIPT, 9),
        ):
            ts = day(8) + timedelta(hours=hours)
            network.add(
                "stock_history",
                id_productitem=item_id,
                date_event=ts,
                id_type=type_id,
                instock_count=level,
            )

    report = queries.correction_rule_tuning(
        spark, network.write(tmp_path / "input"), output=output
    ).first()
    rule = rule_tuning.load_rule(spark, output)
    assert (report.n_examples, SnapshotTable(spark, output).notes()["beyond_caps"]) == (
        32,
        8,
    )
    assert 1.5 <= rule.caps[0] < 2 and min(rule.caps[1:]) >= 4 and rule.pwo_limit >= 21
    assert report.tuned_gain > report.current_gain
