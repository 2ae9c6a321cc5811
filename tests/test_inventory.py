"""Check lots and allocations against hand-computed cases, and FIFO matching and apportionment against plain Python."""

import random
from collections import Counter, deque
from fractions import Fraction

import pytest

from shelfwatch import Tables, TimeWindow
from shelfwatch.operators.apportionment import apportion
from shelfwatch.operators.queues import match_fifo
from shelfwatch.operators.timeline import Timeline
from shelfwatch.plans import inventory
from shelfwatch.plans.movements import RECEIPT, SALE, WRITE_OFF
from tests.networks import UNKNOWN_ID, Network, day

RECOUNT = 4


def add_stock_events(network: Network, item: int, *events: tuple) -> None:
    for event_day, type_id, level in events:
        network.add(
            "stock_history",
            id_productitem=item,
            date_event=day(event_day),
            id_type=type_id,
            instock_count=level,
        )


def test_match_fifo_matches_reference_queue_including_backorders(either_spark):
    rng = random.Random(0)
    events = [
        (
            rng.choice([1, 1, 1, 2, None]),
            step,
            rng.choice([-30, -3, -1, -1, 0, 1, 2, 30]),
        )
        for step in range(300)
    ]
    expected = Counter()
    for key in (1, 2, None):
        stock, backorders = deque(), deque()
        for _, step, amount in (event for event in events if event[0] == key):
            (stock if amount > 0 else backorders).extend([step] * abs(amount))
            while stock and backorders:
                expected[key, stock.popleft(), backorders.popleft()] += 1

    timeline = Timeline.of(
        either_spark.createDataFrame(events, "key long, step long, amount long"),
        ["key"],
        ["step"],
    )
    rows = match_fifo(timeline, "amount", ["step"]).collect()
    matches = [
        ((row.key, row.deposit.step, row.withdrawal.step), row.units)
        for row in rows
        if row.withdrawal
    ]
    assert dict(matches) == expected and len(matches) == len(expected)
    assert {row.deposit.step for row in rows} == {
        step for _, step, amount in events if amount > 0
    }
    assert {row.units for row in rows if not row.withdrawal} == {0}


def test_lots_are_consumed_in_fifo_order(spark, tmp_path):
    network = Network()
    (perishable_product, item, _), (_, nonperishable_item, _) = (
        network.stocked_product(),
        network.stocked_product(),
    )
    for hours in (48, 500, None):
        network.add(
            "storage_conditions",
            id_product=perishable_product,
            id_shelflifewunit=11,
            shelflife=hours,
        )
    # The day 3 sale is a late-arriving event that falls exactly on the first lot's expiry time.
    add_stock_events(
        network,
        item,
        (1, RECEIPT, 10),
        (2, None, 15),
        (2.5, SALE, None),
        (3.5, SALE, 4),
        (3, SALE, 12),
    )
    add_stock_events(
        network, item, (5, WRITE_OFF, 1), (6, RECOUNT, -7), (7, SALE, 2), (7, SALE, 2)
    )
    add_stock_events(network, nonperishable_item, (1, SALE, 3), (90, SALE, 1))
    add_stock_events(network, UNKNOWN_ID, (1, RECEIPT, 3))
    lots_df = inventory.stock_lot_ageing(
        Tables.from_folder(spark, network.write(tmp_path))
    )
    assert sorted(map(tuple, lots_df.collect())) == [
        (1, item, day(1), 10, 10, 0, 0, day(3.5), 7),
        (2, item, day(2), 5, 1, 3, 0, day(6), 0),
        (8, item, day(7), 2, 0, 0, 2, None, 0),
        (10, nonperishable_item, day(1), 3, 2, 0, 1, None, None),
    ]


def test_apportion_matches_exact_fractions_beyond_double_precision(spark):
    rng, claims, expected = random.Random(0), [], {}
    for key in range(200):
        scale = rng.choice([1, 1, 10**17])
        requested = [
            scale * rng.choice([0, 1, 1, 2, 7]) + rng.choice([0, 0, 1])
            for _ in range(rng.randint(1, 6))
        ]
        supply = rng.randrange(sum(requested) + 3)
        quotas = [
            Fraction(min(supply, sum(requested)) * claim, sum(requested) or 1)
            for claim in requested
        ]
        allocated = list(map(int, quotas))
        for i in sorted(range(len(allocated)), key=lambda i: -(quotas[i] % 1))[
            : int(sum(quotas)) - sum(allocated)
        ]:
            allocated[i] += 1
        claims += [(key, i, claim, supply) for i, claim in enumerate(requested)]
        expected |= {(key, i): units for i, units in enumerate(allocated)}
    claims_df = spark.createDataFrame(
        claims, "key long, place long, claim long, supply long"
    )
    actual = apportion(
        claims_df, ["key"], "claim", "supply", ["place"], "part"
    ).collect()
    assert {(row.key, row.place): row.part for row in actual} == expected


# Two stores sell 2 and 1 units per day and have 4 and 1 in stock. Each case lists the shelf life in hours, the hub's
# latest stock levels for two offers, and the expected need and allocation per store.
ALLOCATION_CASES = {
    "enough for both": (None, (5, 99), (10, 6), (10, 6)),
    "the larger remainder gets the last unit": (None, (99, 7), (10, 6), (4, 3)),
    "equal remainders favour the first store": (None, (99, 4), (10, 6), (3, 1)),
    "an unknown level is skipped": (None, (8, None), (10, 6), (5, 3)),
    "a negative level is none": (None, (8, -1), (10, 6), (0, 0)),
    "a short shelf life lowers the need": (90, (0, 99), (2, 2), (2, 2)),
    "a full store needs nothing": (30, (0, 99), (0, 0), (0, 0)),
}


@pytest.fixture(scope="module")
def allocations(spark, tmp_path_factory) -> dict[str, list]:
    network = Network()
    for hours, (earlier_level, later_level), _, _ in ALLOCATION_CASES.values():
        product, item, offer = network.stocked_product()
        network.add(
            "storage_conditions",
            id_product=product,
            id_shelflifewunit=11,
            shelflife=hours,
        )
        network.store_levels(item, (0, 8), (1.5, 6), (2.5, 4), (3, 50))
        network.store_levels(network.item(product, 2), (0, 3), (1.5, 2), (2.5, 1))
        network.hub_levels(network.offer(product, isactive=False), (2, later_level))
        network.hub_levels(offer, (1, earlier_level), (3, 1000))
    tables = Tables.from_folder(
        spark, network.write(tmp_path_factory.mktemp("allocations"))
    )
    rows = sorted(
        inventory.hub_stock_allocation(tables, TimeWindow(day(1), day(3))).collect()
    )
    return {name: rows[2 * i : 2 * i + 2] for i, name in enumerate(ALLOCATION_CASES)}


@pytest.mark.parametrize("name", ALLOCATION_CASES)
def test_allocation(allocations, name):
    stocks, needs, allocated = zip(
        *[(row.store_stock, row.need, row.allocated) for row in allocations[name]]
    )
    assert (stocks, needs, allocated) == ((4, 1), *ALLOCATION_CASES[name][2:])
