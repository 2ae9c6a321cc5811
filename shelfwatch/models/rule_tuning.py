"""Tune the purchase multiplier's thresholds and caps on the gains from historical corrections.

Each correction made by a buyer is an example, with its gain measured by :mod:`~shelfwatch.plans.applied`. A rule
admits the examples it would have allowed, and the tuned rule maximizes the total admitted gain. Spark pre-aggregates
the gains into bins of examples that every candidate rule treats identically, so the grid search is exhaustive and its
cost is independent of history length. The data is observational rather than experimental, so the result is only a
recommendation for buyers to review.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from shelfwatch.functions.columns import is_true, fill_null
from shelfwatch.functions.numbers import decimal_sum
from shelfwatch.plans import applied, correction
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.plans.correction import STANDARD_RULE, CorrectionRule
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# Gains have nine decimal places. Summing them as scaled integers makes equally good rules tie exactly.
_UNITS_PER_POINT = 10**9


@dataclass(frozen=True)
class ParameterGrid:
    """Candidate parameter values, in ascending order. Tuned limits stay ordered, and tuned caps are non-decreasing."""

    pwo_limits: Sequence[float] = range(31)
    high_rprs: Sequence[float] = range(0, 501, 25)
    caps: Sequence[float] = tuple(quarters / 4 for quarters in range(4, 21))


def tune_rule(
    tables: Tables, output: str, grid: ParameterGrid = ParameterGrid()
) -> DataFrame:
    """Return each parameter's current and tuned value, along with the example count and both rules' gains.

    The result overwrites the ``output`` table, from which :func:`load_rule` reads the tuned rule. ``beyond_caps`` in
    the table metadata counts examples whose multiplier exceeds every candidate cap, often due to a data entry error.
    """
    examples = materialize(get_measured_corrections(tables))
    tuned_rule = find_best_rule(examples, grid)
    param_structs = [
        struct(
            lit(name).alias("parameter"),
            lit(current).alias("current_value"),
            lit(tuned).alias("tuned_value"),
        )
        for (name, current), tuned in zip(
            _parameters(STANDARD_RULE).items(),
            _parameters(tuned_rule).values(),
            strict=True,
        )
    ]
    totals = examples.agg(
        count("*").alias("n_examples"),
        rule_gain(STANDARD_RULE).alias("current_gain"),
        rule_gain(tuned_rule).alias("tuned_gain"),
    )
    metadata = {
        "rule": asdict(tuned_rule),
        "beyond_caps": examples.where(col("k_applied") > max(grid.caps)).count(),
    }
    return SnapshotTable(tables.spark, output).replace(
        totals.select(inline(array(*param_structs)), "*"), **metadata
    )


def load_rule(spark: SparkSession, path: str) -> CorrectionRule:
    """Load the rule saved by :func:`tune_rule`."""
    return CorrectionRule.from_fields(SnapshotTable(spark, path).notes()["rule"])


def get_measured_corrections(tables: Tables) -> DataFrame:
    """Return corrections with a known ``gain``, plus their ``k_applied``, ``pwo_total``, ``rpr`` and ``shelf_days``."""
    measured_df = applied.correction_effects(tables).where(col("gain").isNotNull())
    with_shelf_life = measured_df.join(
        correction.get_min_shelf_life(tables), PRODUCT, "left"
    )
    return with_shelf_life.select("gain", "k_applied", "pwo_total", "rpr", "shelf_days")


def rule_gain(rule: CorrectionRule) -> Column:
    """Return an aggregate expression for the total gain of the examples that ``rule`` admits."""
    is_admitted = rule.applies() & (col("k_applied") <= rule.cap("shelf_days"))
    return (
        fill_null(decimal_sum(when(is_admitted, _gain_units())), 0).cast("double")
        / _UNITS_PER_POINT
    )


def find_best_rule(
    examples: DataFrame, grid: ParameterGrid = ParameterGrid()
) -> CorrectionRule:
    """Return the rule with the highest gain, breaking ties by the fewest parameter changes from the standard rule."""
    best_rule, best_score = STANDARD_RULE, None
    for threshold_rule, gains in _iter_threshold_combinations(
        _compute_admitted_gains(examples, grid), grid
    ):
        gain, _, caps = _find_best_caps(gains, grid.caps)
        rule = replace(threshold_rule, caps=caps)
        score = gain, len(
            _parameters(rule).items() & _parameters(STANDARD_RULE).items()
        )
        if best_score is None or score > best_score:
            best_rule, best_score = rule, score
    return best_rule


def _gain_units() -> Column:
    return F.round(col("gain") * _UNITS_PER_POINT)


def _compute_admitted_gains(examples: DataFrame, grid: ParameterGrid) -> np.ndarray:
    """Return cumulative gains indexed by grid position: ``pwo_total`` limit, minimum ``rpr``, shelf-life band and cap.

    The second axis has an extra entry at index 0 for no ``rpr`` requirement.
    """

    def count_true(conditions: list[Column]) -> Column:
        return sum(is_true(condition).cast("int") for condition in conditions)

    shape = (
        len(grid.pwo_limits),
        1 + len(grid.high_rprs),
        len(STANDARD_RULE.caps),
        len(grid.caps),
    )
    bin_cols = {
        "limit": shape[0]
        - count_true([col("pwo_total") <= limit for limit in grid.pwo_limits]),
        "high_rpr": count_true([col("rpr") >= high_rpr for high_rpr in grid.high_rprs]),
        "band": STANDARD_RULE.band("shelf_days"),
        "cap": shape[3] - count_true([col("k_applied") <= cap for cap in grid.caps]),
    }
    admissible_df = examples.withColumns(bin_cols).where(
        (col("limit") < shape[0]) & (col("cap") < shape[3])
    )
    bin_gains = np.zeros(shape, object)
    for *bin_index, gain in (
        admissible_df.groupBy(*bin_cols).agg(decimal_sum(_gain_units())).collect()
    ):
        bin_gains[*bin_index] = int(gain)
    return np.flip(np.flip(bin_gains, 1).cumsum(1), 1).cumsum(0).cumsum(3)


def _iter_threshold_combinations(
    admitted_gains: np.ndarray, grid: ParameterGrid
) -> Iterator[tuple[CorrectionRule, np.ndarray]]:
    """Yield a rule for each combination of the three thresholds, with its admitted gains by shelf-life band and cap."""
    limit_pairs = combinations_with_replacement(enumerate(grid.pwo_limits), 2)
    for limits, (rpr_index, high_rpr) in product(
        limit_pairs, enumerate(grid.high_rprs, start=1)
    ):
        (strict_index, pwo_limit), (relaxed_index, relaxed_limit) = limits
        gains = (
            admitted_gains[strict_index, 0]
            + admitted_gains[relaxed_index, rpr_index]
            - admitted_gains[strict_index, rpr_index]
        )
        yield CorrectionRule(pwo_limit, relaxed_limit, high_rpr), gains


def _find_best_caps(
    gains: np.ndarray, caps: Sequence[float]
) -> tuple[int, int, tuple[float, ...]]:
    """Find the best non-decreasing caps across bands. Return their gain, how many are standard, and the caps."""
    best_up_to_cap = [(0, 0, ())] * len(caps)
    for band_gains, standard_cap in zip(gains, STANDARD_RULE.caps, strict=True):
        best_at_cap = [
            (gain + band_gain, n_standard + (cap == standard_cap), (*chosen_caps, cap))
            for (gain, n_standard, chosen_caps), band_gain, cap in zip(
                best_up_to_cap, band_gains, caps, strict=True
            )
        ]
        best_up_to_cap = list(accumulate(best_at_cap, max))
    return best_up_to_cap[-1]


def _parameters(rule: CorrectionRule) -> dict[str, float]:
    limits = {
        "pwo_limit": rule.pwo_limit,
        "pwo_upper": rule.relaxed_pwo_limit,
        "rpr_limit": rule.high_rpr,
    }
    caps = {f"cap_{number}": cap for number, cap in enumerate(rule.caps, start=1)}
    return {name: float(value) for name, value in (limits | caps).items()}
