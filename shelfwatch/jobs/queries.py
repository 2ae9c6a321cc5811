"""Query entry points that run the batch jobs on a folder of Parquet tables, with reporting calendar dates as defaults.

Each query writes its result under ``output`` and returns it. ``output`` defaults to a new shared workspace folder.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import (
    apply,
    archive,
    backfill,
    estimates,
    integrity,
    load,
    metrics,
    publish,
    refresh,
)
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import availability
from shelfwatch.plans.correction import STANDARD_RULE, CorrectionRule
from shelfwatch.reporting_calendar import ARCHIVE_CUTOFF, REPORT_WINDOW, RUN_DATE
from shelfwatch.sources.feeds import in_deliveries
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import new_folder_path


def availability_score(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Compute each product's share of store time without a simultaneous store and hub stockout."""
    return metrics.write_availability_score(
        Tables.from_folder(spark, folder), window, output or new_folder_path(spark)
    )


def sale_share_report(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
    product_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compute each product's share of network time on sale, before and after deducting monitor-reported stockouts."""
    tables = Tables.from_folder(spark, folder)
    return metrics.write_sale_share_report(
        tables, window, output or new_folder_path(spark), product_ids
    )


def correction_requests(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Compute each product's capped purchase multiplier and build the corresponding update request."""
    tables = Tables.from_folder(spark, folder)
    return metrics.write_correction_requests(
        tables, output or new_folder_path(spark), run_date, rule
    )


def correction_apply(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Merge a run's multipliers into a stored copy of the provider offers and return the updated table."""
    return apply.apply_corrections(
        Tables.from_folder(spark, folder),
        run_date,
        output or new_folder_path(spark),
        rule,
    )


def metrics_run_publish(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Publish all three metrics together for one run date."""
    store = publish.MetricsStore(spark, output or new_folder_path(spark))
    return store.publish(Tables.from_folder(spark, folder), run_date, rule)


def correction_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Backfill the purchase multiplier and its inputs for every past run date."""
    return backfill.backfill_corrections(
        Tables.from_folder(spark, folder), output or new_folder_path(spark), rule
    )


def availability_incremental_refresh(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Build the weekly availability scores incrementally, refreshing after each batch of log events."""
    tables = Tables.from_folder(spark, folder)
    tables.check(availability.INPUTS)
    scores = refresh.WeeklyScores(spark, output or new_folder_path(spark), window)
    scores.catch_up(tables)
    return scores.read()


def stock_log_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load both logs into one event table and a quarantine table, and return their daily counts."""
    return load.load_stock_logs(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    )


def stock_log_archive(
    spark: SparkSession,
    folder: str,
    until: datetime = ARCHIVE_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Archive the events that no later window needs and return the daily counts of both logs."""
    logs = archive.ArchivedLogs(spark, output or new_folder_path(spark))
    logs.archive(Tables.from_folder(spark, folder), until)
    return logs.counts()


def sale_history_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the full sale history feed batch by batch and return the cleaned sale intervals."""
    tables = Tables.from_folder(spark, folder)
    tables.check(["sale_history"])
    intervals = load.SaleIntervals(spark, output or new_folder_path(spark))
    for batch in in_deliveries(tables, "sale_history"):
        intervals.merge(batch)
    return intervals.read()


def daily_stock_snapshot(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Build a daily snapshot of each store item's closing stock."""
    return load.write_daily_snapshot(
        Tables.from_folder(spark, folder), window, output or new_folder_path(spark)
    )


def source_integrity_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count orphaned foreign keys and invalid values in the input tables."""
    return integrity.audit_sources(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    )


def approx_network_availability(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Estimate the network's mean availability score from a random sample of products."""
    tables = Tables.from_folder(spark, folder)
    return estimates.estimate_network_availability(
        tables, window, output or new_folder_path(spark)
    )


def approx_products_flagged(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each store's distinct count of products flagged out of stock per day, week and month."""
    return estimates.estimate_products_flagged(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    )
