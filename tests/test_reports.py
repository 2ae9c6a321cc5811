"""Boundary and tie-breaking tests for the reports, with expected results calculated by hand rather than from the SQL.

Unless a case says otherwise, product 1 has item 1 in store 1 and offer 1, and the window is the week from Monday,
day 1, up to day 8.
"""

from collections.abc import Callable
from contextlib import closing
from datetime import date, timedelta

import pytest

from shelfwatch import Tables, TimeWindow
from shelfwatch.plans import (
    applied,
    audits,
    availability,
    correction,
    movements,
    outages,
    sale_share,
    scorecards,
    stock_logs,
)
from tests.compare import ParallelCheckRunner
from tests.networks import Network, day

WEEK = TimeWindow(day(1), day(8))
DAY = 86_400

# Each case populates a network and returns the report function and its expected rows.
Case = Callable[[Network], tuple[Callable, list[tuple]]]
CASES: dict[str, Case] = {}


def case(build: Case) -> Case:
    CASES[build.__name__] = build
    return build


def bind_week_window(report: Callable) -> Callable:
    return lambda tables: report(tables, WEEK)


def add_sale_intervals(
    network: Network, *intervals: tuple[float, float | None]
) -> None:
    for start, end in intervals:
        network.add(
            "sale_history",
            id_productitem=1,
            date_start=day(start),
            date_end=end and day(end),
        )


@case
def the_last_level_goes_by_count_and_needs_store_history(network):
    # Two events precede the cutoff, so the second one inserted counts as the latest, though it is dated at the cutoff.
    network.store_levels(1, (2, 5), (8, None), (3, 7))
    network.hub_levels(1, (1, 4), (9, 6))
    _, item_id, offer_id = network.stocked_product()
    network.store_levels(item_id, (8, 1))
    network.hub_levels(offer_id, (2, 9))
    network.store_levels(network.stocked_product()[1], (4, 2))
    expected = [(1, 1, day(8), None, day(1), 4), (3, 1, day(4), 2, None, None)]
    return lambda tables: stock_logs.combined_last_level(tables, day(8)), expected


@case
def a_store_lags_if_it_was_out_before_and_until_the_hub_came_back(network):
    network.hub_levels(1, (1, 0), (3, 5), (4, 0), (5, 5), (5.5, 0), (6, 5), (7, 0))
    network.store_levels(1, (2, 0), (3, 5), (5, 0))
    expected = [(1, 1, day(3), day(3), 0, False), (1, 1, day(6), day(8), 2 * DAY, True)]
    return bind_week_window(outages.hub_recovery_lag), expected


@case
def survival_rounds_hours_up_and_keeps_open_outages_at_risk(network):
    hour = 1 / 24
    intervals = [
        (1, 1.5),
        (2, 2 + 3 * hour),
        (3, 3 + 3.001 * hour),
        (4, 4 + 6 * hour),
        (8 - 3.5 * hour, 9),
    ]
    network.store_levels(
        1, *[event for start, end in intervals for event in ((start, 0), (end, 5))]
    )
    return bind_week_window(outages.outage_survival_curve), [
        (1, 3, 4, 1, 3 / 4),
        (1, 4, 3, 1, 1 / 2),
        (1, 6, 1, 1, 0),
    ]


@case
def a_day_that_is_half_in_stock_counts_double_and_a_worse_one_not_at_all(network):
    # Daily demand is 10, then 20 in half a day (scaled to 40), then no observation, then 0.
    network.store_levels(1, (0, 30), (1.5, 20), (2.5, 0), (3, 8), (3.25, 0), (4, 9))
    rate = 0.8 * (0.8 * 10 + 0.2 * 40)
    return lambda tables: movements.smoothed_demand_rate(
        tables, TimeWindow(day(1), day(5))
    ), [(1, 1, 3, rate)]


@case
def orders_are_raised_to_whole_packages_but_not_for_rounding_noise(network):
    # Score 50 and supply 55 give a 1.1 multiplier: 10 packages become exactly 11, and 7 loose units round up to 8.
    network.add(
        "weekly_dataset", id_product=1, run_date=date(2024, 1, 8), pwo_total=10.0
    )
    network.add(
        "supply_plan", id_product=1, date_due=day(3), fact=55.0, count_original=100.0
    )
    for due_day, n_packages, package_size in (
        (8, 10.0, 5.0),
        (9, None, None),
        (10, 0.0, 5.0),
        (15, 1.0, 5.0),
    ):
        order_line = {
            "purchase_nominal": n_packages,
            "package_count": package_size,
            "count_original": 7.0,
        }
        network.add("supply_plan", id_product=1, date_due=day(due_day), **order_line)
    network.add(
        "supply_plan",
        id_product=404,
        date_due=day(9),
        package_count=4.0,
        count_original=6.0,
    )
    expected = [(1, 2, 1.1, 57, 63), (404, 1, 1, 6, 8)]
    return (
        lambda tables: correction.corrected_purchase_plan(tables, date(2024, 1, 8)),
        expected,
    )


@case
def touching_sale_intervals_are_one_spell_and_one_may_end_with_the_window(network):
    add_sale_intervals(
        network, (-3, 2), (2, 3), (2, 3), (2.5, 3.5), (5, 4), (6, 6), (7, 8)
    )
    return bind_week_window(sale_share.sale_share_merged), [(1, 1, 2, 3.5 * DAY, 50)]


@case
def the_moving_mean_starts_on_the_seventh_day_and_forgets_the_first(network):
    network.store_levels(1, (1, 0), (2, 5), (8.5, 0))
    scores = [(50, None), *[(100, None)] * 5, (100, 650 / 7), (75, 675 / 7)]
    expected = [
        (1, day(day_number).date(), *values)
        for day_number, values in enumerate(scores, start=1)
    ]
    return (
        lambda tables: availability.availability_daily(
            tables, TimeWindow(day(1), day(9))
        ),
        expected,
    )


@case
def touching_and_overlapping_outages_are_one_episode(network):
    network.store_levels(1, (0, 0), (2, -1), (4, 5), (3, 0), (5, 5), (7, 0), (6, 5))
    return bind_week_window(outages.store_outage_episodes), [
        (1, 1, day(1), day(5), 4 * DAY, 3)
    ]


@case
def hub_time_counts_once_for_each_store_and_missing_history_is_in_stock(network):
    network.item(1, 2)
    network.store_levels(1, (1, 0), (4, 5))
    network.hub_levels(1, (3, 0), (5, 5))
    return bind_week_window(outages.outage_cause_split), [
        (1, 2, 2 * DAY, 3 * DAY, DAY, 100 * 13 / 14)
    ]


@case
def an_outage_that_ends_as_another_starts_is_not_simultaneous(network):
    network.store_levels(1, (2, 0), (4, 5))
    network.store_levels(network.item(1, 2), (4, 0), (6, 5))
    return bind_week_window(outages.network_outage_peaks), [(1, 2, 1, day(2), 0)]


@case
def listing_and_stock_split_the_window_in_four(network):
    add_sale_intervals(network, (0, 4))
    network.store_levels(1, (3.5, 0), (5, None))
    return bind_week_window(outages.listing_stock_mismatch), [
        (1, 1, 0.5 * DAY, 2.5 * DAY, DAY, 3 * DAY)
    ]


@case
def an_outage_is_split_at_the_hour_and_at_midnight(network):
    network.store_levels(1, (2 - 1 / 96, 0), (2 + 1 / 48, 5))
    expected = [(1, 1, 23, 900, 25), (1, 2, 0, 1800, 50)]
    return (
        lambda tables: outages.outage_hour_profile(tables, WEEK).where(
            "out_seconds > 0"
        ),
        expected,
    )


@case
def equally_long_outages_rank_by_product(network):
    for item_id, end in (
        (1, 3),
        (network.stocked_product()[1], 4),
        (network.stocked_product()[1], 3),
    ):
        network.store_levels(item_id, (2, 0), (end, 5))
    expected = [
        (1, date(2024, 1, 1), 1, 2, None, 2 * DAY),
        (1, date(2024, 1, 1), 2, 1, None, DAY),
    ]
    return (
        lambda tables: outages.worst_products_per_store(tables, WEEK, places=2),
        expected,
    )


@case
def a_day_exactly_three_deviations_above_the_median_is_no_anomaly(network):
    # In eighths of a day, the median is 2 and the median absolute deviation is 1.
    for day_number, eighths in enumerate([1, 1, 2, 2, 3, 5, 6], start=1):
        network.store_levels(1, (day_number, 0), (day_number + eighths / 8, 5))
    expected = [(1, date(2024, 1, 7), 75, 25, 12.5, True)]
    return (
        lambda tables: outages.store_outage_anomalies(tables, WEEK).where("is_anomaly"),
        expected,
    )


@case
def movements_follow_time_then_id_and_skip_unknown_levels(network):
    for event_day, type_id, level in (
        (1, 2, 10),
        (8, 1, 4),
        (3, 1, 7),
        (3, 3, 6),
        (4, 1, None),
        (9, 2, 9),
        (9, 1, 11),
    ):
        network.add(
            "stock_history",
            id_productitem=1,
            date_event=day(event_day),
            id_type=type_id,
            instock_count=level,
        )
    expected = [
        (1, date(2024, 1, 1), 3, 3, 0, 1, -4),
        (1, date(2024, 1, 8), 3, 2, 5, 0, 5),
    ]
    return movements.stock_movement_summary, expected


@case
def lost_demand_is_unknown_for_a_pair_that_was_never_in_stock(network):
    network.store_levels(1, (0, 10), (1, 5), (6, 0))
    network.store_levels(network.item(1, 2), (1, 0))
    return bind_week_window(movements.lost_demand_estimate), [
        (1, 1, 10, 2 * DAY, 4),
        (1, 2, 0, 7 * DAY, None),
    ]


@case
def cover_exactly_as_long_as_the_usable_shelf_life_is_no_risk(network):
    network.store_levels(1, (2, 7), (6, 0))
    for shelf_days in (5, 50, None):
        network.add(
            "storage_conditions",
            id_product=1,
            id_shelflifewunit=10,
            shelflife=shelf_days,
        )
    return bind_week_window(movements.stock_cover_vs_shelf_life), [
        (1, 1, 4, 7, 4, 4, False)
    ]


@case
def lateness_counts_from_the_latest_earlier_booking_and_equal_times_are_on_time(
    network,
):
    network.store_levels(1, (5, 1), (5, 1), (2, 1), (4, 1))
    return audits.late_event_audit, [
        ("store", 3, 1, 1, day(2), 3 * DAY),
        ("store", 4, 1, 1, day(4), DAY),
    ]


@case
def an_event_exactly_two_weeks_old_is_not_stale(network):
    network.store_levels(1, (1, 5))
    network.store_levels(network.item(1, 2), (0, 5), (0, 0), (-1, 9), (15, 9))
    network.stocked_product()
    expected = [(1, 2, day(0), 0, "stale_out"), (2, 1, None, None, "no_history")]
    return lambda tables: audits.stale_stock_pairs(tables, day(15)), expected


@case
def equal_items_multiply_and_equal_offers_do_not(network):
    network.item(1, 1)
    network.offer(1)
    network.offer(1, stock_dimensiontype=None)
    return audits.fanout_audit, [(1, 1, 2, 2, 4, False)]


@case
def a_tick_sees_the_last_booked_event_of_its_own_instant(network):
    network.store_levels(1, (2, 5), (2, 0), (2.5, 3))
    for tick_day, flag in ((1.9, True), (2, True), (2, None), (2.5, False)):
        network.add(
            "oos_ticks", id_productitem=1, date_tick=day(tick_day), instant=flag
        )
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    expected = [
        (1, monday, "unknown", 1, 1),
        (1, tuesday, "in", 1, 0),
        (1, tuesday, "out", 2, 1),
    ]
    return audits.tick_stock_reconciliation, expected


@case
def hub_outages_outside_the_assortment_are_shown(network):
    network.hub_levels(network.offer(network.add("products")), (0, 0), (1, 5), (7, 0))
    expected = [(1, "assortment_only", 1, 0, None), (2, "hub_only", 0, 2, day(8))]
    return bind_week_window(audits.assortment_hub_coverage), expected


@case
def a_window_off_the_hour_loses_and_shortens_sales(network):
    add_sale_intervals(
        network, (0, 2), (3, 4), (7, None), (8 + 1 / 96, None), (20, None)
    )
    window = TimeWindow(day(1) + timedelta(minutes=30), day(8) + timedelta(minutes=30))
    expected = [
        (1, "exact", 1, DAY, DAY),
        (1, "lost", 1, 0, DAY - 1800),
        (1, "negative", 1, -900, 900),
        (1, "outside", 1, 0, 0),
        (1, "shortened", 1, DAY, DAY + 1800),
    ]
    return lambda tables: audits.sale_clamp_audit(tables, window), expected


@case
def an_exact_or_unknown_delivery_is_not_short(network):
    network.add("providers")
    network.store_levels(1, (0, 5), (4.5, 0))
    for due, actual in ((1, 10.0), (2, 5.0), (3, None), (8, 0.0)):
        network.add(
            "supply_plan",
            id_product=1,
            id_provider=1,
            date_due=day(due),
            fact=actual,
            count_original=10.0,
        )
    return bind_week_window(scorecards.provider_scorecard), [
        (1, 3, 1, 50, 1, 50),
        (2, 0, 0, None, 0, None),
    ]


@case
def a_store_averages_over_its_pairs_even_without_ticks_or_sales(network):
    network.stocked_product()
    network.store_levels(1, (0, 5))
    add_sale_intervals(network, (1, 4.5))
    # One tick is 0.1488% of a week, which is rounded before averaging.
    network.add("oos_ticks", id_productitem=1, date_tick=day(2), ab=True)
    return bind_week_window(scorecards.store_scorecard), [
        (1, date(2024, 1, 1), 2, 50, 25, 0.075)
    ]


@case
def a_fall_of_exactly_five_points_is_a_drop_and_ties_go_to_the_first_store(network):
    for item_id in (1, network.item(1, 2)):
        network.store_levels(item_id, (0, 5), (9, 0), (9.35, 5))
    expected = [(1, date(2024, 1, 8), 95, 100, None, 1)]
    return (
        lambda tables: scorecards.availability_weekly_drops(
            tables, TimeWindow(day(1), day(15))
        ),
        expected,
    )


@case
def a_raised_multiplier_is_compared_with_uncorrected_weeks_of_its_band(network):
    # All products score 50 in the first week. Only product 1 is stocked for the second week.
    network.store_levels(1, (7.875, 5))
    inputs = {
        1: (9.9, 12.9, [1.0, 2.0]),
        2: (5.0, 6.0, [1.0]),
        3: (5.0, 0.0, [1.0, None]),
        4: (10.0, 0.0, [1.5]),
    }
    for product_id, (pwo, next_pwo, multipliers) in inputs.items():
        network.stocked_product()
        for monday, pwo_total in ((8, pwo), (15, next_pwo)):
            network.add(
                "weekly_dataset",
                id_product=product_id,
                run_date=day(monday).date(),
                pwo_total=pwo_total,
            )
        for multiplier in multipliers:
            network.add(
                "applied_corrections",
                id_product=product_id,
                run_date=date(2024, 1, 8),
                k_applied=multiplier,
            )
    expected = [
        (1, date(2024, 1, 8), 2, None, 9.9, 50, 1, 50, 2, 48),
        (4, date(2024, 1, 8), 1.5, None, 10, 50, 0, None, None, None),
    ]
    return applied.correction_effects, expected


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")

    def check_report(name: str) -> None:
        network = Network()
        network.stocked_product()
        report, expected = CASES[name](network)
        actual = sorted(
            map(
                tuple,
                report(Tables.from_folder(spark, network.write(root / name))).collect(),
            )
        )
        assert actual == [
            tuple(pytest.approx(x) if type(x) in (int, float) else x for x in row)
            for row in expected
        ]

    with closing(ParallelCheckRunner(request, "test_report", check_report)) as runner:
        yield runner


@pytest.mark.parametrize("name", CASES)
def test_report(request, checks, name):
    checks.wait_for(request)
