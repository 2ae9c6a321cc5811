"""Backfill the purchase multiplier and its inputs for every past run date."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from shelfwatch.plans import correction
from shelfwatch.plans.correction import (
    STANDARD_RULE,
    CorrectionRule,
    group_consecutive_runs,
)
from shelfwatch.sources.stored import PartitionedTable
from shelfwatch.sources.tables import Tables

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "run_date date, id_product bigint, psb double, supply double, k double"
# Each pass sorts the logs once for all its run dates. An interrupted job loses at most one pass.
RUNS_PER_PASS = 13


def backfill_corrections(
    tables: Tables,
    output: str,
    rule: CorrectionRule = STANDARD_RULE,
    runs_per_pass: int = RUNS_PER_PASS,
) -> DataFrame:
    """Backfill the ``weekly_dataset`` run dates missing from the history table at ``output`` and return the table.

    The rule is recorded per date, and dates computed with a different rule are recomputed. If such a date is no
    longer in ``weekly_dataset``, raise ``ValueError`` rather than return a history that mixes rules.
    """
    tables.check(correction.INPUTS)
    history = PartitionedTable(tables.spark, output, "run_date", HISTORY_SCHEMA)
    rules_by_date, run_dates = history.notes().get(
        "rules", {}
    ), correction.get_reported_run_dates(tables)
    completed_dates = {
        day
        for day, fields in rules_by_date.items()
        if CorrectionRule.from_fields(fields) == rule
    }
    if stale_dates := sorted(
        rules_by_date.keys() - completed_dates - set(map(str, run_dates))
    ):
        raise ValueError(
            f"{output} has runs under another rule that weekly_dataset no longer covers: {stale_dates}"
        )
    for dates in group_consecutive_runs(
        [day for day in run_dates if str(day) not in completed_dates], runs_per_pass
    ):
        log.info("Backfilling %d runs from %s to %s", len(dates), dates[0], dates[-1])
        multipliers = correction.compute_product_multipliers(tables, dates, rule=rule)
        rules_by_date |= dict.fromkeys(map(str, dates), asdict(rule))
        updates = multipliers.select("run_date", "id_product", "psb", "supply", "k")
        history.replace_partitions(updates, dates, rules=rules_by_date)
    return history.read()
