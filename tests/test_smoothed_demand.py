"""Tests for the smoothed demand rate, checked against the exponential smoothing recurrence."""

from functools import reduce

import pytest

from shelfwatch import Tables, TimeWindow
from shelfwatch.plans.movements import smoothed_demand_rate
from tests.networks import Network, day

# Each case holds an item's (day, stock level) events and the expected demand observations for days 1 to 5.
CASES = [
    ([], [0, 0, 0, 0, 0]),
    ([(0, 0)], []),
    ([(0, 50), (1.5, 40), (4.5, 37)], [10, 0, 0, 3, 0]),
    ([(0, 0), (2.25, 9), (2.5, 6), (4.25, 0), (5.5, 8)], [4, 0, 0]),
    ([(0, 50), (3.5, 43)], [0, 0, 7, 0, 0]),
    ([(i + 0.5, 50 - 7 * i) for i in range(6)], [7] * 5),
]


def test_demand_rate_matches_recurrence_without_higher_order_functions(spark, tmp_path):
    network = Network()
    for events, _ in CASES:
        network.store_levels(network.stocked_product()[1], *events)
    rates_df = smoothed_demand_rate(
        Tables.from_folder(spark, network.write(tmp_path)), TimeWindow(day(1), day(6))
    )
    for row, (_, observed) in zip(sorted(rates_df.collect()), CASES, strict=True):
        assert row.n_days == len(observed)
        if observed:
            assert row.demand_rate == pytest.approx(
                reduce(lambda rate, x: 0.8 * rate + 0.2 * x, observed), rel=1e-12
            )
            assert min(observed) <= row.demand_rate <= max(observed)
        else:
            assert row.demand_rate is None
    # Spark interprets higher-order array functions element by element, outside whole-stage codegen.
    assert (
        "lambdafunction" not in rates_df._jdf.queryExecution().executedPlan().toString()
    )
