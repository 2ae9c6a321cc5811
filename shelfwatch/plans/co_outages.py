"""Find products from the same provider that are out of stock at the hub at the same time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    log,
    min_by,
    struct,
)

from shelfwatch.functions.clock import MICROSECOND, micros_between, seconds
from shelfwatch.functions.columns import is_true, fill_null
from shelfwatch.operators import intervals
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.intervals import END, START
from shelfwatch.operators.joins import OTHER_END, OTHER_START, overlap_join
from shelfwatch.periods import PERIOD, TimeWindow
from shelfwatch.plans import outages
from shelfwatch.plans.catalogue import PRODUCT, PROVIDER
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

MIN_SIMILARITY = 0.25

# Slots per window. A slot is hot if its out-of-stock product count exceeds the threshold times the provider's average.
N_TIME_SLOTS = 256
HOT_SLOT_THRESHOLD = 2
# Loosens the candidate filters so floating-point error can't drop a valid pair.
_MARGIN = 0.999


def get_main_providers(tables: Tables) -> DataFrame:
    """Return the most frequent provider among each product's items, breaking ties by smallest ID."""
    item_counts = (
        tables.product_items.where(col(PROVIDER).isNotNull())
        .groupBy(PRODUCT, PROVIDER)
        .count()
    )
    return item_counts.groupBy(PRODUCT).agg(
        min_by(PROVIDER, struct(-col("count"), PROVIDER)).alias(PROVIDER)
    )


def co_outage_pairs(
    tables: Tables, window: TimeWindow, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find same-provider product pairs with similar hub outages, by Jaccard similarity (intersection over union).

    Candidate filtering avoids a cross join of each provider's products without missing any similar pair; see
    :func:`find_candidate_pairs`. One sweep per product then computes its overlap with each of its candidates.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    episodes = get_provider_episodes(tables, window)
    candidates = materialize(find_candidate_pairs(episodes, window, min_similarity))
    spans = episodes.select(PRODUCT, START, END)
    smaller_spans = spans.withColumnRenamed(PRODUCT, "smaller").join(
        candidates, "smaller"
    )
    larger_spans = spans.withColumnRenamed(PRODUCT, "larger").join(
        candidates.select("larger").distinct(), "larger"
    )
    durations = intervals.sum_overlap_duration(
        smaller_spans, larger_spans, ["larger"], by=["smaller"]
    )
    shared_micros = col("shared_micros").cast("bigint")
    pairs = candidates.join(durations, ["smaller", "larger"]).select(
        least("smaller", "larger").alias("product_a"),
        greatest("smaller", "larger").alias("product_b"),
        PROVIDER,
        seconds(shared_micros).alias("shared_seconds"),
        (shared_micros / (col("both_totals") - shared_micros)).alias("similarity"),
    )
    return pairs.where(col("similarity") >= min_similarity)


def get_provider_episodes(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return hub outages of products that have a provider, adding the provider and total outage duration ``out``."""
    episodes = materialize(
        outages.get_hub_episodes(tables, window).select(PRODUCT, START, END)
    )
    totals = episodes.groupBy(PRODUCT).agg(F.sum(intervals.length()).alias("out"))
    return materialize(
        episodes.join(
            materialize(totals.join(get_main_providers(tables), PRODUCT)), PRODUCT
        )
    )


def find_candidate_pairs(
    episodes: DataFrame, window: TimeWindow, min_similarity: float
) -> DataFrame:
    """Find product pairs that could reach ``min_similarity``, as ``smaller`` and ``larger`` by total outage duration.

    Applies prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008) to time.
    A similar pair's overlap exceeds the duration pruned from either product, so it still overlaps after pruning.
    That remaining overlap plus the larger pruned duration must reach the threshold. As a result, a provider-wide
    outage only pairs products with little other outage time, and incidental overlaps are filtered out.
    """
    threshold = _MARGIN * min_similarity
    spans = materialize(_prune_hot_slots(episodes, window, threshold))
    # Similarity is bounded by smaller total / larger total, so the larger is in the same size class or the next.
    size_class = floor(log(1 / threshold, "out"))
    product = struct("out", PRODUCT, "set_aside")
    smaller_spans = spans.select(
        PROVIDER, size_class.alias("size_class"), product.alias("smaller"), START, END
    )
    size_classes = explode(array(size_class, size_class - 1)).alias("size_class")
    larger_spans = spans.select(
        PROVIDER, size_classes, product.alias("larger"), START, END
    )

    prefix_overlap = F.sum(
        micros_between(greatest(START, OTHER_START), least(END, OTHER_END))
    ).alias("seen")
    combined_micros = col("smaller.out") + col("larger.out")
    return (
        overlap_join(smaller_spans, larger_spans, [PROVIDER, "size_class"])
        .where(col("smaller") < col("larger"))
        .groupBy("smaller", "larger", PROVIDER)
        .agg(prefix_overlap)
        .where(
            col("seen") + greatest("smaller.set_aside", "larger.set_aside")
            >= threshold / (1 + threshold) * combined_micros
        )
        .select(
            col("smaller")[PRODUCT], col("larger")[PRODUCT], PROVIDER, combined_micros
        )
        .toDF("smaller", "larger", PROVIDER, "both_totals")
    )


def _prune_hot_slots(
    episodes: DataFrame, window: TimeWindow, max_fraction: float
) -> DataFrame:
    """Prune the hottest slots first, keeping a product's pruned time ``set_aside`` under a fraction of its total."""
    slot_length = (window.micros // N_TIME_SLOTS + 1) * MICROSECOND
    slots = TimeWindow(window.start, window.start + N_TIME_SLOTS * slot_length).by(
        slot_length
    )
    segments = intervals.split_by_period(
        episodes.withColumn("episode", col(START)), slots
    )
    hot_slots = materialize(
        segments.groupBy(PROVIDER, PERIOD)
        .agg(count_distinct(PRODUCT).alias("crowd"))
        .withColumn("usual", avg("crowd").over(Window.partitionBy(PROVIDER)))
        .where(col("crowd") > HOT_SLOT_THRESHOLD * col("usual"))
    )
    product_window = Window.partitionBy(PRODUCT)
    pruned_slots = materialize(
        segments.join(hot_slots, [PROVIDER, PERIOD])
        .groupBy(PRODUCT, "out", PERIOD, "crowd")
        .agg(F.sum(intervals.length()).alias("micros"))
        .withColumn(
            "so_far",
            F.sum("micros").over(product_window.orderBy(desc("crowd"), PERIOD)),
        )
        .where(col("so_far") < max_fraction * col("out"))
        .groupBy(PRODUCT)
        .agg(
            F.max("so_far").alias("set_aside"),
            collect_list(PERIOD).alias("skipped_slots"),
        )
    )
    return (
        segments.join(pruned_slots, PRODUCT, "left")
        .where(~is_true(array_contains("skipped_slots", col(PERIOD))))
        .groupBy(
            PROVIDER,
            PRODUCT,
            "out",
            fill_null("set_aside", 0).alias("set_aside"),
            "episode",
        )
        .agg(F.min(START).alias(START), F.max(END).alias(END))
    )


def co_outage_clusters(
    tables: Tables, window: TimeWindow, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Cluster similar products into connected components, using the smallest product ID as the cluster ID."""
    members = connected_components(
        co_outage_pairs(tables, window, min_similarity), "product_a", "product_b"
    )
    members = members.toDF(PRODUCT, "cluster_id")
    sizes = materialize(
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    return members.join(sizes, "cluster_id").select(
        PRODUCT, "cluster_id", "cluster_size"
    )
