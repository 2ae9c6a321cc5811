"""Report queries over a folder of Parquet tables, with default dates from the reporting calendar."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.periods import TimeWindow
from shelfwatch.plans import (
    applied,
    audits,
    availability,
    catalogue,
    co_outages,
    correction,
    estimates,
    inventory,
    movements,
    outages,
    sale_share,
    scorecards,
    stock_logs,
    supply,
    table_functions,
)
from shelfwatch.plans.correction import STANDARD_RULE, CorrectionRule
from shelfwatch.reporting_calendar import (
    FEBRUARY,
    OFF_HOUR_WINDOW,
    REPORT_WINDOW,
    RUN_DATE,
    RUN_DATES,
    RUN_WINDOW,
)
from shelfwatch.sources.tables import Tables


def active_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product-store pairs that are expected to be on sale."""
    return catalogue.active_assortment(Tables.from_folder(spark, folder))


def store_unit_quantum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum sellable quantity of each store item."""
    return catalogue.store_unit_quantum(Tables.from_folder(spark, folder))


def hub_unit_quantum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum usable quantities of each product at the hub."""
    return catalogue.hub_unit_quantum(Tables.from_folder(spark, folder))


def store_stock_intervals(
    spark: SparkSession, folder: str, until: datetime = REPORT_WINDOW.end
) -> DataFrame:
    """Return the validity interval of each store stock level."""
    return stock_logs.store_stock_intervals(Tables.from_folder(spark, folder), until)


def hub_stock_intervals(
    spark: SparkSession, folder: str, until: datetime = REPORT_WINDOW.end
) -> DataFrame:
    """Return the validity interval of each hub stock level."""
    return stock_logs.hub_stock_intervals(Tables.from_folder(spark, folder), until)


def store_oos_intervals(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the store out-of-stock intervals that overlap the window."""
    return stock_logs.store_oos_intervals(Tables.from_folder(spark, folder), window)


def hub_oos_intervals(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the hub out-of-stock intervals that overlap the window."""
    return stock_logs.hub_oos_intervals(Tables.from_folder(spark, folder), window)


def store_last_level(
    spark: SparkSession, folder: str, until: datetime = REPORT_WINDOW.end
) -> DataFrame:
    """Return the last known stock level per product and store."""
    return stock_logs.store_last_level(Tables.from_folder(spark, folder), until)


def hub_last_level(
    spark: SparkSession, folder: str, until: datetime = REPORT_WINDOW.end
) -> DataFrame:
    """Return the last known hub stock level per product."""
    return stock_logs.hub_last_level(Tables.from_folder(spark, folder), until)


def combined_last_level(
    spark: SparkSession, folder: str, until: datetime = REPORT_WINDOW.end
) -> DataFrame:
    """Join the last known store and hub stock levels, as defined by the availability score."""
    return stock_logs.combined_last_level(Tables.from_folder(spark, folder), until)


def interval_overlap_join(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the overlaps between logged store and hub out-of-stock intervals, to help diagnose low scores."""
    return availability.interval_overlaps(Tables.from_folder(spark, folder), window)


def store_availability(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the lost time per product and store."""
    return availability.store_availability(Tables.from_folder(spark, folder), window)


def availability_breakdown(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Classify each pair's lost time as logged, carried in or presumed, and report how many times it is counted."""
    return availability.availability_breakdown(
        Tables.from_folder(spark, folder), window
    )


def availability_daily(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the daily availability score and its seven-day moving average."""
    return availability.availability_daily(Tables.from_folder(spark, folder), window)


def sale_interval_clamp(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the sale intervals of sellable items before and after clamping, including those it excludes."""
    return sale_share.sale_interval_clamp(Tables.from_folder(spark, folder), window)


def sale_interval_seconds(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the sale intervals of sellable items, clamped to the window."""
    return sale_share.sale_interval_seconds(Tables.from_folder(spark, folder), window)


def sale_share_by_store(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the on-sale duration and its share of the window, per product and store."""
    return sale_share.sale_share_by_store(Tables.from_folder(spark, folder), window)


def tick_share_by_store(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the monitor's out-of-stock ticks as shares of the window, per product and store."""
    return sale_share.tick_share_by_store(Tables.from_folder(spark, folder), window)


def sale_share_network(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return each product's on-sale share and tick share, both averaged over the active stores."""
    return sale_share.sale_share_network(Tables.from_folder(spark, folder), window)


def sale_share_weekly(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the on-sale share report for each week."""
    return sale_share.sale_share_weekly(Tables.from_folder(spark, folder), window)


def sale_share_merged(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the on-sale share per product and store after merging overlapping intervals."""
    return sale_share.sale_share_merged(Tables.from_folder(spark, folder), window)


def supply_completeness(
    spark: SparkSession, folder: str, window: TimeWindow = RUN_WINDOW
) -> DataFrame:
    """Return each product's fill rate: the percentage of the ordered quantity that was delivered."""
    return supply.supply_completeness(Tables.from_folder(spark, folder), window)


def shelf_life_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return shelf lives in days and the resulting caps on the purchase multiplier."""
    return correction.shelf_life_days(Tables.from_folder(spark, folder))


def correction_breakdown(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Return the inputs, intermediate values and deciding rule for each purchase multiplier."""
    return correction.correction_breakdown(
        Tables.from_folder(spark, folder), run_date, rule=rule
    )


def corrected_purchase_plan(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Return the coming week's orders with the multipliers applied, in whole packages."""
    return correction.corrected_purchase_plan(
        Tables.from_folder(spark, folder), run_date, rule=rule
    )


def correction_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each raised multiplier's effect on the following week against similar uncorrected products."""
    return applied.correction_effects(Tables.from_folder(spark, folder))


def store_outage_episodes(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the continuous outage episodes per product and store."""
    return outages.store_outage_episodes(Tables.from_folder(spark, folder), window)


def hub_outage_episodes(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the continuous hub outage episodes per product."""
    return outages.hub_outage_episodes(Tables.from_folder(spark, folder), window)


def outage_cause_split(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Split each product's outage time into store-only, hub-only and joint time."""
    return outages.outage_cause_split(Tables.from_folder(spark, folder), window)


def listing_stock_mismatch(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Measure how long products were on sale while out of stock, and off sale while in stock."""
    return outages.listing_stock_mismatch(Tables.from_folder(spark, folder), window)


def network_outage_peaks(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return each product's peak number of concurrent store outages and its network-wide outage duration."""
    return outages.network_outage_peaks(Tables.from_folder(spark, folder), window)


def hub_recovery_lag(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Measure how long stores stay out of stock after the hub is restocked."""
    return outages.hub_recovery_lag(Tables.from_folder(spark, folder), window)


def outage_hour_profile(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return each store's outage profile by hour of the week."""
    return outages.outage_hour_profile(Tables.from_folder(spark, folder), window)


def store_outage_anomalies(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Find the days on which an unusually large share of a store's assortment was out of stock."""
    return outages.store_outage_anomalies(Tables.from_folder(spark, folder), window)


def worst_products_per_store(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the top ten products by outage duration per store and week."""
    return outages.worst_products_per_store(Tables.from_folder(spark, folder), window)


def outage_survival_curve(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Estimate the probability that an outage lasts beyond a given number of hours, per store."""
    return outages.outage_survival_curve(Tables.from_folder(spark, folder), window)


def co_outage_pairs(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Find pairs of products from the same provider whose hub outages tend to co-occur."""
    return co_outages.co_outage_pairs(Tables.from_folder(spark, folder), window)


def co_outage_clusters(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Find clusters of products linked directly or transitively by co-occurring hub outages."""
    return co_outages.co_outage_clusters(Tables.from_folder(spark, folder), window)


def stock_movement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly units sold, received and written off per product."""
    return movements.stock_movement_summary(Tables.from_folder(spark, folder))


def lost_demand_estimate(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Estimate the unit sales that each store lost while out of stock."""
    return movements.lost_demand_estimate(Tables.from_folder(spark, folder), window)


def smoothed_demand_rate(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Estimate each product's current daily demand per store, adjusted for out-of-stock days."""
    return movements.smoothed_demand_rate(Tables.from_folder(spark, folder), window)


def stock_cover_vs_shelf_life(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Compare the days of cover of store stock with its usable shelf life."""
    return movements.stock_cover_vs_shelf_life(
        Tables.from_folder(spark, folder), window
    )


def stock_lot_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Return store stock lots under FIFO consumption, with the quantities written off or sold after expiry."""
    return inventory.stock_lot_ageing(Tables.from_folder(spark, folder))


def hub_stock_allocation(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Allocate hub stock to stores for the week after the window, in proportion to need if there is a shortage."""
    return inventory.hub_stock_allocation(Tables.from_folder(spark, folder), window)


def weekly_dataset_build(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Aggregate raw movements into the weekly measures that determine eligibility for purchase correction."""
    return movements.compute_weekly_measures(
        Tables.from_folder(spark, folder), run_dates
    )


def provider_scorecard(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Compare providers on delivery performance and product availability."""
    return scorecards.provider_scorecard(Tables.from_folder(spark, folder), window)


def store_scorecard(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Compare stores on weekly availability, on-sale share and tick share."""
    return scorecards.store_scorecard(Tables.from_folder(spark, folder), window)


def availability_weekly_drops(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Find products with a sharp week-over-week drop in availability."""
    return scorecards.availability_weekly_drops(
        Tables.from_folder(spark, folder), window
    )


def fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find product-store pairs whose lost time is inflated by join fan-out in the availability score."""
    return audits.fanout_audit(Tables.from_folder(spark, folder))


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find log events that were recorded out of event-time order."""
    return audits.late_event_audit(Tables.from_folder(spark, folder))


def assortment_hub_coverage(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Reconcile the assortment with hub outages in both directions."""
    return audits.assortment_hub_coverage(Tables.from_folder(spark, folder), window)


def stale_stock_pairs(
    spark: SparkSession, folder: str, until: datetime = REPORT_WINDOW.end
) -> DataFrame:
    """Find product-store pairs whose stock log is missing or has had no events for two weeks."""
    return audits.stale_stock_pairs(Tables.from_folder(spark, folder), until)


def sale_clamp_audit(
    spark: SparkSession, folder: str, window: TimeWindow = OFF_HOUR_WINDOW
) -> DataFrame:
    """Measure the sale time that clamping excludes from the on-sale share."""
    return audits.sale_clamp_audit(Tables.from_folder(spark, folder), window)


def tick_stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monitor ticks with the logged stock level as of each tick."""
    return audits.tick_stock_reconciliation(Tables.from_folder(spark, folder))


def approx_outage_quantiles(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return approximate quantiles of outage duration per store."""
    return estimates.approx_outage_quantiles(Tables.from_folder(spark, folder), window)


def approx_busiest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter items in each store's change log per day."""
    return estimates.approx_busiest_items(Tables.from_folder(spark, folder))


def metric_table_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Query both window metrics through the SQL table functions, for February and with default arguments."""
    return table_functions.query_joined_metrics(
        Tables.from_folder(spark, folder), {"february": FEBRUARY, "default": None}
    )
