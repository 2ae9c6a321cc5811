"""Compute the purchase multiplier ``k``, which scales a product's orders based on the previous week.

If availability was lower than supply shortfalls explain, the product was under-ordered, so its orders are scaled by
supply completeness divided by availability. The weekly metrics ``pwo_total`` and ``rpr`` determine whether a product
is eligible for correction, and its shelf life caps the multiplier.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    format_string,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from shelfwatch.functions.clock import WEEK
from shelfwatch.functions.columns import ColumnOrName, column, is_true, fill_null
from shelfwatch.functions.numbers import format_double
from shelfwatch.periods import PERIOD, RUN_LENGTH, Periods, TimeWindow
from shelfwatch.plans import availability, supply
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

INPUTS = (*availability.INPUTS, "storage_conditions", "weekly_dataset", "supply_plan")

# Days per shelf-life unit code, as (numerator, denominator): years, months, days, hours and a second code for days.
DAYS_PER_UNIT = {8: (365, 1), 9: (365, 12), 10: (1, 1), 11: (1, 24), 12: (1, 1)}
DAYS_FOR_UNKNOWN_UNIT = 9999.0
# Fraction of the shelf life during which a product can still be sold.
USABLE_SHARE = 0.8

FULL_SUPPLY = 100.0

# SQL template for updating a multiplier in the purchasing database.
REQUEST_FORMAT = "update tdistributionproviderproducts set purchase_correctioncoef = %s where id_product = %s;"


@dataclass(frozen=True)
class CorrectionRule:
    """Eligibility thresholds and multiplier caps for purchase corrections."""

    # A product is corrected if its pwo_total is within the limit, or within the relaxed limit and its rpr is high.
    pwo_limit: float = 10
    relaxed_pwo_limit: float = 15
    high_rpr: float = 200
    # Usable shelf lives below 3, 15 and 30 days use the first three caps; longer or unknown ones use the last.
    usable_day_limits: tuple[float, ...] = (3, 15, 30)
    caps: tuple[float, ...] = (2.0, 2.5, 3.0, 3.5)

    def __post_init__(self) -> None:
        if len(self.caps) != len(self.usable_day_limits) + 1:
            raise ValueError(
                "A rule needs a cap for each shelf-life limit, and one for longer shelf lives"
            )

    @classmethod
    def from_fields(cls, fields: Mapping) -> "CorrectionRule":
        """Build a rule from deserialized JSON fields, converting lists back to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )

    def applies(self) -> Column:
        """Check whether a row's ``pwo_total`` and ``rpr`` allow a correction, treating a null result as false."""
        pwo = col("pwo_total")
        return is_true(
            (pwo <= self.pwo_limit)
            | ((pwo <= self.relaxed_pwo_limit) & (col("rpr") >= self.high_rpr))
        )

    def band(self, shelf_days: ColumnOrName) -> Column:
        """Return the index into ``caps``: the number of limits the usable shelf life reaches (all of them if null)."""
        usable_days = USABLE_SHARE * column(shelf_days)
        return sum(
            (
                when(usable_days < limit, 0).otherwise(1)
                for limit in self.usable_day_limits
            ),
            lit(0),
        )

    def cap(self, shelf_days: ColumnOrName) -> Column:
        """Return the maximum multiplier allowed for a shelf life."""
        return get(lit([float(cap) for cap in self.caps]), self.band(shelf_days))


STANDARD_RULE = CorrectionRule()


def calibrate_rule(
    weekly_df: DataFrame, strict_quantile: float = 0.6, relaxed_quantile: float = 0.8
) -> CorrectionRule:
    """Calibrate thresholds for weekly metrics scaled differently from the upstream report, keeping the standard caps.

    The two ``pwo_total`` limits are set at the given quantiles, so at least those fractions of rows pass, and
    ``high_rpr`` is the median ``rpr``. A metric with no values keeps its default thresholds.
    """
    quantiles = percentile_approx(
        "pwo_total", [strict_quantile, relaxed_quantile]
    ), percentile_approx("rpr", 0.5)
    limits, high_rpr = weekly_df.agg(*quantiles).first()
    rule = CorrectionRule(*limits or ())
    return rule if high_rpr is None else replace(rule, high_rpr=high_rpr)


def shelf_life_days(tables: Tables, rule: CorrectionRule = STANDARD_RULE) -> DataFrame:
    """Return the shelf life in days and the multiplier cap for each storage condition."""
    days = lit(DAYS_FOR_UNKNOWN_UNIT)
    for unit, (numerator, denominator) in DAYS_PER_UNIT.items():
        converted_days = col("shelflife").cast("double") * numerator / denominator
        days = when(col("id_shelflifewunit") == unit, converted_days).otherwise(days)
    shelf_lives = tables.storage_conditions.select(PRODUCT, days.alias("shelf_days"))
    return shelf_lives.withColumn("cap", rule.cap("shelf_days"))


def get_min_shelf_life(tables: Tables) -> DataFrame:
    """Return the minimum non-null ``shelf_days`` for each product with a storage condition."""
    return (
        shelf_life_days(tables)
        .groupBy(PRODUCT)
        .agg(F.min("shelf_days").alias("shelf_days"))
    )


def get_run_weeks(run_dates: Sequence[date]) -> Periods:
    """Return weekly periods spanning the lookback weeks of the earliest through the latest run date."""
    if len({run_date.weekday() for run_date in run_dates}) != 1:
        raise ValueError(
            "Run dates can only be computed together if they fall on the same day of the week"
        )
    return TimeWindow(
        TimeWindow.for_run(min(run_dates)).start, TimeWindow.for_run(max(run_dates)).end
    ).by(RUN_LENGTH)


def group_consecutive_runs(run_dates: Iterable[date], longest: int) -> list[list[date]]:
    """Group run dates into batches of at most ``longest`` consecutive weeks."""
    groups: list[list[date]] = []
    for run_date in sorted(run_dates, key=lambda day: (day.weekday(), day)):
        if (
            groups
            and groups[-1][-1] + RUN_LENGTH == run_date
            and len(groups[-1]) < longest
        ):
            groups[-1].append(run_date)
        else:
            groups.append([run_date])
    return groups


def get_reported_run_dates(tables: Tables) -> list[date]:
    """Collect the distinct run dates in ``weekly_dataset``. There is at most one per calendar day."""
    return [
        row.run_date
        for row in tables.weekly_dataset.select("run_date").distinct().collect()
    ]


def build_correction_inputs(
    tables: Tables, run_dates: Sequence[date], scores: DataFrame | None = None
) -> DataFrame:
    """Join the weekly rows for ``run_dates`` to the ``psb`` and ``supply`` of each run's lookback week.

    Pass ``scores`` to reuse scores already computed by product and :func:`get_run_weeks` period.
    """
    weeks = get_run_weeks(run_dates)
    if scores is None:
        scores = availability.AvailabilityCalculator(tables, weeks).scores()
    week_idx = (datediff("run_date", lit(min(run_dates))) / RUN_LENGTH.days).cast("int")
    return (
        tables.weekly_dataset.where(col("run_date").isin(list(run_dates)))
        .withColumn(PERIOD, week_idx)
        .join(scores, [PRODUCT, PERIOD], "left")
        .join(
            supply.aggregate_supply_by_period(tables, weeks), [PRODUCT, PERIOD], "left"
        )
        .select(
            "run_date",
            PERIOD,
            PRODUCT,
            "rpr",
            "pwo_total",
            "psb",
            fill_null("supply", FULL_SUPPLY).alias("supply"),
        )
    )


def with_multiplier(
    inputs: DataFrame, rule: CorrectionRule = STANDARD_RULE
) -> DataFrame:
    """Add the multiplier ``k``, its intermediate columns and a ``reason`` code. Requires a ``shelf_days`` column."""
    psb = col("psb")
    supply_pct = col("supply")
    raw_k = col("raw_k")
    cap = col("cap")
    has_zero_input = (supply_pct == 0) | (psb == 0)
    # Expected availability if every order had been delivered in full.
    estimate = when(has_zero_input, 100.0).otherwise(try_divide(100 * psb, supply_pct))
    reason = (
        when(~rule.applies(), "rule_off")
        .when(has_zero_input, "zero_input")
        .when(psb.isNull(), "no_score")
        .when(raw_k > cap, "capped")
        .otherwise("ratio")
    )
    uncapped = when(rule.applies(), 100 / estimate).otherwise(1.0)
    uncapped_df = inputs.withColumns(
        {"estimate": estimate, "raw_k": uncapped, "cap": rule.cap("shelf_days")}
    )
    return uncapped_df.withColumns(
        {"k": when(raw_k > cap, cap).otherwise(raw_k), "reason": reason}
    )


def compute_product_multipliers(
    tables: Tables,
    run_dates: Sequence[date],
    scores: DataFrame | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Compute the minimum multiplier per run date and product, using the product's shortest shelf life."""
    inputs = build_correction_inputs(tables, run_dates, scores)
    return with_multiplier(
        inputs.join(get_min_shelf_life(tables), PRODUCT, "left"), rule
    )


def correction_breakdown(
    tables: Tables,
    run_date: date,
    scores: DataFrame | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Return a run's multipliers with all inputs and intermediate values, one row per product and storage condition."""
    inputs = materialize(
        build_correction_inputs(tables, [run_date], scores).drop("run_date", PERIOD)
    )
    shelf_lives = shelf_life_days(tables).drop("cap")
    # Storage conditions can be skewed by product. Spark can split that side in an inner join, but not in a left join.
    unmatched_df = inputs.join(
        shelf_lives.select(PRODUCT).distinct(), PRODUCT, "left_anti"
    )
    return with_multiplier(
        inputs.join(shelf_lives, PRODUCT).unionByName(
            unmatched_df, allowMissingColumns=True
        ),
        rule,
    )


def correction_requests(
    tables: Tables,
    run_date: date,
    scores: DataFrame | None = None,
    rule: CorrectionRule = STANDARD_RULE,
) -> DataFrame:
    """Return a run's multipliers with their SQL UPDATE statements. A null multiplier renders as an empty string."""
    update_sql = format_string(
        REQUEST_FORMAT, coalesce(format_double("k"), lit("")), PRODUCT
    )
    return correction_breakdown(tables, run_date, scores, rule).select(
        PRODUCT, "k", update_sql.alias("request")
    )


def corrected_purchase_plan(
    tables: Tables, run_date: date, rule: CorrectionRule = STANDARD_RULE
) -> DataFrame:
    """Return original and corrected (whole-package) order totals per product for the week starting on ``run_date``."""
    week_start = datetime.combine(run_date, time())
    order_lines = supply.get_due_order_lines(
        tables, TimeWindow(week_start, week_start + WEEK)
    )
    package_size = when(col("package_count") > 0, col("package_count")).otherwise(1.0)
    # Identical order lines get the same correction, so pre-aggregate them to reduce skew in the join.
    line_counts = (
        order_lines.where(supply.ordered_amount() > 0)
        .groupBy(
            PRODUCT,
            supply.ordered_amount().alias("amount"),
            package_size.alias("package"),
        )
        .agg(count("*").alias("n_lines"))
    )
    multipliers = (
        compute_product_multipliers(tables, [run_date], rule=rule)
        .where(col("k") > 0)
        .select(PRODUCT, "k")
    )
    k = fill_null("k", 1.0)
    # Round before ceil so floating-point error in an exact package count doesn't add an extra package.
    n_packages = ceil(F.round(col("amount") * k / col("package"), 6))
    return (
        line_counts.join(multipliers, PRODUCT, "left")
        .groupBy(PRODUCT)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min(k).alias("k"),
            F.sum(col("n_lines") * col("amount")).alias("ordered"),
            F.sum(col("n_lines") * n_packages * col("package")).alias("corrected"),
        )
    )
