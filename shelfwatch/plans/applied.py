"""Correction multipliers applied by buyers and their estimated effects."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, floor, lit, max_by, struct

from shelfwatch.functions.clock import day_of, interval_lit
from shelfwatch.functions.columns import fill_null
from shelfwatch.operators.joins import lookup_join
from shelfwatch.periods import RUN_LAG, RUN_LENGTH
from shelfwatch.plans import correction
from shelfwatch.plans.availability import AvailabilityCalculator
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

PRODUCT_WEEK = [PRODUCT, "run_date"]

# Bucket widths for stratification. Product-weeks with the same run date and metric buckets form a stratum.
PWO_BAND = 5
PSB_BAND = 10


def get_applied_multipliers(tables: Tables) -> DataFrame:
    """Return the latest ``k_applied``, even if null, for each product and run date that has an entry."""
    return tables.applied_corrections.groupBy(*PRODUCT_WEEK).agg(
        max_by("k_applied", "id").alias("k_applied")
    )


def correction_effects(tables: Tables) -> DataFrame:
    """Estimate the effect of each multiplier above 1 on the next week's ``psb`` and ``pwo_total``.

    An effect is the week-over-week change minus the mean change of the ``n_controls`` product-weeks in the same
    stratum with a multiplier of exactly 1, or null if there are none. This controls for regression to the mean.
    ``gain`` is the availability effect minus the write-off effect. Both metrics must be known for both weeks for a
    row to be included.
    """
    weeks = materialize(_get_scored_weeks(tables).where(col("pwo_total").isNotNull()))
    previous_run_date = date_sub("run_date", RUN_LENGTH.days).alias("run_date")
    next_weeks = weeks.select(
        PRODUCT, previous_run_date, struct("psb", "pwo_total").alias("next")
    )
    # Round first so that floating-point error cannot move a score across a bucket boundary.
    buckets = floor(col("pwo_total") / PWO_BAND).alias("pwo"), floor(
        F.round("psb", 6) / PSB_BAND
    ).alias("psb")
    changes = materialize(
        weeks.join(next_weeks, PRODUCT_WEEK)
        .join(get_applied_multipliers(tables), PRODUCT_WEEK)
        .withColumn("stratum", struct("run_date", *buckets))
    )

    psb_change, pwo_change = (
        col("next")[name] - col(name) for name in ("psb", "pwo_total")
    )
    baseline = (
        count("*").alias("n_controls"),
        avg(psb_change).alias("usual_psb"),
        avg(pwo_change).alias("usual_pwo"),
    )
    controls = materialize(
        changes.where(col("k_applied") == 1).groupBy("stratum").agg(*baseline)
    )
    psb_effect = psb_change - col("usual_psb")
    pwo_effect = pwo_change - col("usual_pwo")
    effects = {
        "psb_effect": psb_effect,
        "pwo_effect": pwo_effect,
        "gain": psb_effect - pwo_effect,
    }
    return lookup_join(
        changes.where(col("k_applied") > 1),
        controls,
        "stratum",
        controls.count(),
        "left",
    ).select(
        *PRODUCT_WEEK,
        "k_applied",
        "rpr",
        "pwo_total",
        "psb",
        fill_null("n_controls", 0).alias("n_controls"),
        *[F.round(effect, 9).alias(name) for name, effect in effects.items()],
    )


def _get_scored_weeks(tables: Tables) -> DataFrame:
    """Return the weekly rows of assortment products, each with the ``psb`` of its lookback week."""
    run_dates = correction.get_reported_run_dates(tables)
    scores = [
        tables.weekly_dataset.select(*PRODUCT_WEEK, lit(0.0).alias("psb")).limit(0)
    ]
    for dates in correction.group_consecutive_runs(run_dates, longest=len(run_dates)):
        weeks = correction.get_run_weeks(dates)
        run_date = day_of(weeks.end() + interval_lit(RUN_LAG))
        scores.append(
            AvailabilityCalculator(tables, weeks)
            .scores()
            .select(PRODUCT, run_date, "psb")
        )
    return tables.weekly_dataset.join(reduce(DataFrame.union, scores), PRODUCT_WEEK)
