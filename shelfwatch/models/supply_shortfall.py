"""Predict which purchase order lines will be delivered short."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, struct, weekday

from shelfwatch.functions.clock import day_of, timestamp_lit, start_of_week
from shelfwatch.functions.columns import fill_null
from shelfwatch.models import linear
from shelfwatch.operators.joins import lookup_join
from shelfwatch.plans import supply
from shelfwatch.plans.catalogue import PRODUCT, PROVIDER
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# Prior weights, in order lines. Provider rates shrink towards the overall rate, product rates towards the provider's.
PROVIDER_PRIOR_LINES = 5
PRODUCT_PRIOR_LINES = 20

# The grouping key for each level of delivery statistics.
DELIVERY_STATS_KEYS = {"provider": PROVIDER, "product": PRODUCT}


def train_and_evaluate(
    tables: Tables, held_out_start: datetime, folder: str
) -> DataFrame:
    """Train and save a model on delivered lines due before ``held_out_start``, and return its ``risk`` for the rest."""
    delivered_lines = (
        tables.supply_plan.where(
            (supply.ordered_amount() > 0) & col("fact").isNotNull()
        )
        .withColumns(
            {"ordered": supply.ordered_amount(), "is_short": supply.is_short()}
        )
        .select(PRODUCT, PROVIDER, "date_due", "ordered", "is_short")
    )
    is_training = col("date_due") < timestamp_lit(held_out_start)
    model = train(delivered_lines.where(is_training), folder)
    return model.evaluate(predict(delivered_lines.where(~is_training), folder))


def train(lines: DataFrame, folder: str) -> linear.RiskModel:
    """Save provider and product delivery statistics for the order lines, then train and save a model that uses them.

    Each training line's own week is excluded from its statistics to prevent target leakage.
    """
    examples = lines = lines.withColumn("week", start_of_week("date_due"))
    for name, key in DELIVERY_STATS_KEYS.items():
        SnapshotTable(lines.sparkSession, f"{folder}/{name}_records").replace(
            _aggregate_delivery_stats(lines, [key])
        )
        weekly_stats = materialize(_aggregate_delivery_stats(lines, [key, "week"]))
        examples = _with_delivery_stats(
            examples, weekly_stats, [key, "week"], f"{name}_left_out"
        )
    model = linear.RiskModel(lines.sparkSession, folder, "is_short")
    model.fit(
        materialize(_with_features(examples, folder).select("features", "is_short"))
    )
    return model


def predict(lines: DataFrame, folder: str) -> DataFrame:
    """Add the saved model's ``risk`` to order lines that have a product, provider, due date and ``ordered`` amount."""
    model = linear.RiskModel(lines.sparkSession, folder, "is_short")
    return model.score(_with_features(lines, folder).select(*lines.columns, "features"))


def _aggregate_delivery_stats(lines: DataFrame, keys: list[str]) -> DataFrame:
    # A struct join key is null-safe, so lines with a null provider match as a group of their own.
    counts = struct(count("*").alias("n_lines"), count_if("is_short").alias("n_short"))
    return lines.groupBy(struct(*keys).alias("key")).agg(counts.alias("record"))


def _with_delivery_stats(
    lines: DataFrame, stats_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    keyed_df = lines.withColumn("key", struct(*keys))
    return lookup_join(
        keyed_df, stats_df.toDF("key", output_col), "key", stats_df.count(), "left"
    ).drop("key")


def _with_features(lines: DataFrame, folder: str) -> DataFrame:
    def get_count(name: str, field: str) -> Column:
        excluded_count = (
            fill_null(f"{name}_left_out.{field}", 0)
            if f"{name}_left_out" in lines.columns
            else 0
        )
        return fill_null(f"{name}.{field}", 0) - excluded_count

    def smoothed_shortfall_rate(
        name: str, prior_rate: Column, prior_weight: int
    ) -> Column:
        return (get_count(name, "n_short") + prior_weight * prior_rate) / (
            get_count(name, "n_lines") + prior_weight
        )

    delivery_stats = {
        name: SnapshotTable(lines.sparkSession, f"{folder}/{name}_records").read()
        for name in DELIVERY_STATS_KEYS
    }
    for name, key in DELIVERY_STATS_KEYS.items():
        lines = _with_delivery_stats(lines, delivery_stats[name], [key], name)
    overall_rate = (
        delivery_stats["provider"]
        .agg((F.sum("record.n_short") + 1) / (F.sum("record.n_lines") + 2))
        .scalar()
    )
    provider_rate = smoothed_shortfall_rate(
        "provider", col("overall_rate"), PROVIDER_PRIOR_LINES
    )
    product_rate = smoothed_shortfall_rate(
        "product", provider_rate, PRODUCT_PRIOR_LINES
    )
    features = {
        "provider_log_odds": log(provider_rate / (1 - provider_rate)),
        "product_log_odds": log(product_rate / (1 - product_rate)),
        "size": log("ordered"),
        **{f"weekday_{day}": weekday(day_of("date_due")) == day for day in range(1, 7)},
    }
    return linear.with_features(
        lines.withColumn("overall_rate", overall_rate), features
    )
