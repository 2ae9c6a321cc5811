"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

Each source gets a target word count. Its documents are first repeated for as many full epochs as fit in the target.
To sample the remainder, each document gets an inclusion probability proportional to its ``preference``, and a rank:
the odds of a uniform draw divided by the odds of that probability. The lowest-ranked documents get one extra copy.
Like the target, the sample size is measured in words, so the cutoff is the rank that comes closest to the target.

Finding each source's rank cutoff only gathers a few numbers per document. Applying the plan requires no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    regexp_count,
    struct,
    when,
)

from shelfwatch.llm.support.order import QuantileSearch, find_weighted_quantiles
from shelfwatch.llm.support.tasks import create_broadcast_table, uniform
from shelfwatch.sources.workspace import materialize

# A mix is configured with one weight per source, so the number of sources must be bounded.
MAX_SOURCES = 100_000

# Bound on the absolute value of the log-scale ranks. Documents with inclusion probability 1 rank lowest.
_RANK_LIMIT = 100.0
_BINS_PER_DOUBLING = 32
_WORD_PATTERN = r"[^\x20\x09-\x0D]++"

Source = str | None


@dataclass(frozen=True)
class Quota:
    """Sampling quota for one source.

    Every document is repeated ``whole_copies`` times. Its inclusion probability is ``scale`` times its preference,
    and it gets one extra copy if its rank is below ``last_rank``.
    """

    source_size: int
    target: float
    whole_copies: int
    scale: float
    last_rank: float


_QUOTA_TYPE = pa.struct(
    {
        "source_size": pa.int64(),
        "target": pa.float64(),
        "whole_copies": pa.int64(),
        "scale": pa.float64(),
        "last_rank": pa.float64(),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """Per-source quotas for a corpus. Only valid for the documents it was computed from."""

    quotas: Mapping[Source, Quota]
    preference: str | None
    seed: int

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies``, ``source``."""
        rows = self._with_copies(docs)
        quota = col("quota")
        return rows.select(
            col("row.doc_id").alias("doc_id"),
            "size",
            coalesce(quota["source_size"], lit(0)).alias("source_size"),
            coalesce(quota["target"], lit(0.0)).alias("target"),
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "source",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once per allocated copy."""
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(docs).select("row", repeats).select("row.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        quotas = {source: vars(quota) for source, quota in self.quotas.items()}
        rows = _with_source_value(
            _with_sampling_inputs(docs, self.preference, self.seed),
            "quota",
            quotas,
            _QUOTA_TYPE,
        )
        quota = col("quota")
        is_sampled = (col("size") > 0) & (
            _sampling_rank(quota["scale"]) < quota["last_rank"]
        )
        return rows.withColumn(
            "copies", coalesce(quota["whole_copies"] + is_sampled.cast("long"), lit(0))
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    preference: str | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``docs``, which needs ``doc_id``, ``text`` and ``source``.

    Each source is capped at ``max_epochs`` times its word count. ``preference`` names a column of positive sampling
    weights, such as a quality score, and defaults to document size; rows with invalid values rank last. A source
    deviates from its target by at most half the word count at its cutoff rank. That is normally a single document,
    but rows with the same ID, text and preference share a rank and are sampled together.

    A null source is treated as a separate source, and sources without a weight are excluded. A null or empty text has
    size 0; it is included in full epochs but never sampled. Texts are never truncated, regardless of length. Other
    columns are ignored, regardless of name. Empty input produces an empty plan.
    """
    doc_stats = materialize(
        _with_sampling_inputs(docs, preference, seed).drop("row")
    ).where(col("size") > 0)
    sizes = dict(_collect_per_source(doc_stats.groupBy("source").sum("size")))
    targets = source_targets(sizes, weights, total_share, max_epochs)
    remainders = {
        source: float(targets[source] % size)
        for source, size in sizes.items()
        if targets[source] % size
    }
    scales = _compute_inclusion_scales(doc_stats, remainders)
    rank_cutoffs = _compute_rank_cutoffs(doc_stats, remainders, scales)
    quotas = {
        source: Quota(
            size,
            float(targets[source]),
            targets[source] // size,
            scales.get(source, 0.0),
            rank_cutoffs.get(source, -math.inf),
        )
        for source, size in sizes.items()
    }
    return MixPlan(quotas, preference, seed)


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> dict[Source, float]:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point with null last."""
    sources = [
        source
        for (source,) in _collect_per_source(
            docs.select(col("source").cast("string")).distinct()
        )
    ]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(pattern)
        )
    )


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_share: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate exact word targets by weight, redistributing any excess over a source's epoch cap to the others."""
    if min(total_share, max_epochs, *weights.values()) < 0:
        raise ValueError("Weights, the total share and the epochs must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    active = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(total_share) * sum(sizes.values())
    weight_left = sum(active.values())
    for source in sorted(active, key=lambda source: sizes[source] / active[source]):
        targets[source] = min(
            words_left * active[source] / weight_left,
            Fraction(max_epochs) * sizes[source],
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - active[source]
    return targets


def _with_sampling_inputs(
    docs: DataFrame, preference: str | None, seed: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``source``, ``size``, uniform ``draw`` and ``preference``."""
    rows = docs.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        uniform(lit(seed), "doc_id", "text").alias("draw"),
    )
    weight = (col("row")[preference] if preference else col("size")).cast("double")
    return rows.withColumn(
        "preference", when((weight > 0) & (weight < math.inf), weight)
    )


def _sampling_rank(scale: Column) -> Column:
    """Return log(draw odds / inclusion odds). Rows with zero or infinite inclusion odds are ordered by their draw."""
    probability = scale * col("preference")
    draw = col("draw")
    log_odds = when(probability >= 1, _RANK_LIMIT / 2).otherwise(
        log(probability) - log1p(-probability)
    )
    return log(draw) - log1p(-draw) - greatest(log_odds, lit(-_RANK_LIMIT / 2))


def _compute_inclusion_scales(
    doc_stats: DataFrame, remainders: Mapping[Source, float]
) -> dict[Source, float]:
    """Compute the per-source factor for which ``min(1, factor * preference)`` samples the remainder in expectation.

    This is the largest factor the other documents need when some of the highest-preference ones have probability 1.
    Candidate cutoffs are evaluated on binned preferences, which bounds the row count per source.
    """
    size = col("size")
    preference = col("preference")
    bins = (
        doc_stats.where(preference.isNotNull())
        .groupBy("source", floor(log2(preference) * _BINS_PER_DOUBLING).alias("bin"))
        .agg(F.sum(size).alias("words"), F.sum(size * preference).alias("moment"))
    )
    window = Window.partitionBy("source").orderBy("bin")
    guaranteed_words = coalesce(
        F.sum("words").over(window.rowsBetween(1, Window.unboundedFollowing)), lit(0)
    )
    factor = (col("rest") - guaranteed_words) / F.sum("moment").over(window)
    factors = _with_source_value(bins, "rest", remainders, pa.float64()).select(
        "source", factor.alias("factor")
    )
    # Cast to single precision to mask rounding differences caused by summation order.
    return dict(factors.groupBy("source").agg(F.max("factor").cast("float")).collect())


def _compute_rank_cutoffs(
    doc_stats: DataFrame,
    remainders: Mapping[Source, float],
    scales: Mapping[Source, float],
) -> dict[Source, float]:
    """Compute the per-source rank cutoff that brings the sampled word count closest to the remainder."""
    groups = {source: group_id for group_id, source in enumerate(remainders)}
    rows = _with_source_value(
        _with_source_value(doc_stats, "group", groups, pa.int64()),
        "scale",
        scales,
        pa.float64(),
    )
    ranked = rows.select(
        "group",
        array(_sampling_rank(col("scale"))).alias("key"),
        col("size").alias("weight"),
    )
    searches = {
        groups[source]: QuantileSearch(remainder, [-_RANK_LIMIT], [_RANK_LIMIT])
        for source, remainder in remainders.items()
    }
    cutoffs = find_weighted_quantiles(ranked, searches)
    return {source: cutoffs[group_id][0] for source, group_id in groups.items()}


def _with_source_value(
    rows: DataFrame, name: str, values: Mapping[Source, object], kind: pa.DataType
) -> DataFrame:
    """Add a column by looking up each row's source in ``values``. Unmatched sources get null."""
    lookup = create_broadcast_table(
        rows.sparkSession,
        values.items(),
        pa.schema({"listed_source": pa.string(), name: kind}),
    )
    return rows.join(
        lookup, col("source").eqNullSafe(col("listed_source")), "left"
    ).drop("listed_source")


def _collect_per_source(rows: DataFrame) -> list:
    collected = rows.limit(MAX_SOURCES + 1).collect()
    if len(collected) > MAX_SOURCES:
        raise ValueError(
            f"A mix cannot have more than {MAX_SOURCES} sources; group them first"
        )
    return collected
