"""Batch jobs for the three main metrics: validate inputs, compute and write results, and report data quality issues."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelfwatch.periods import TimeWindow
from shelfwatch.plans import availability, correction, sale_share
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.plans.correction import STANDARD_RULE, CorrectionRule
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables

log = logging.getLogger(__name__)


def write_availability_score(
    tables: Tables, window: TimeWindow, output: str
) -> DataFrame:
    """Write a window's availability scores to the table at ``output`` and return them ordered by product.

    Reversed intervals are treated as empty. Their counts are logged and recorded in the table metadata.
    """
    tables.check(availability.INPUTS)
    calculator = availability.AvailabilityCalculator(tables, window.whole())
    reversed_counts = calculator.count_reversed_intervals()
    log.info(
        "Took %(store)d reversed store intervals and %(hub)d reversed hub intervals as empty",
        reversed_counts,
    )
    scores = availability.format_score_report(calculator.scores(), tables)
    table = SnapshotTable(tables.spark, output)
    return table.replace(
        scores, window=str(window), reversed_intervals=reversed_counts
    ).orderBy(PRODUCT)


def write_sale_share_report(
    tables: Tables,
    window: TimeWindow,
    output: str,
    product_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write a window's on-sale share report to the table at ``output`` and return it."""
    tables.check(sale_share.INPUTS)
    report = sale_share.sale_share_report(tables, window, product_ids)
    return SnapshotTable(tables.spark, output).replace(report, window=str(window))


def write_correction_requests(
    tables: Tables,
    output: str,
    run_date: date | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Write and return the update requests for ``run_date`` (default: today) without executing them.

    Three tables are written under ``output``: ``requests`` holds the rows, ``statements`` holds their text with one
    request per line, and ``findings`` lists products with a null multiplier or multiple requests for buyer review.
    """
    run_date = run_date or date.today()
    spark = tables.spark
    metadata = {"run_date": str(run_date)}
    tables.check(correction.INPUTS)
    requests = correction.correction_requests(tables, run_date, rule=rule)
    requests = SnapshotTable(spark, f"{output}/requests").replace(requests, **metadata)
    SnapshotTable(spark, f"{output}/statements", "text").replace(
        requests.select("request"), **metadata
    )

    has_null_k = col("n_null_k") > 0
    has_multiple = col("n_requests") > 1
    counts = requests.groupBy(PRODUCT).agg(
        count("*").alias("n_requests"), count_if(col("k").isNull()).alias("n_null_k")
    )
    findings = SnapshotTable(spark, f"{output}/findings").replace(
        counts.where(has_null_k | has_multiple), **metadata
    )
    n_null, n_multiple = findings.agg(
        count_if(has_null_k), count_if(has_multiple)
    ).first()
    log.info(
        "Run of %s: %d products have a null multiplier and %d have several requests",
        run_date,
        n_null,
        n_multiple,
    )
    return requests
