"""Catalogue lookups: the assortment of each store and the minimum unit of each product.

A *pair* is a product-store combination. A *quantum* is the smallest amount of a product that can be sold or issued;
a stock level below it counts as out of stock.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    lit,
    row_number,
    size,
    struct,
    when,
)

from shelfwatch.functions.columns import is_true, fill_null
from shelfwatch.operators.joins import lookup_join
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

PRODUCT = "id_product"
STORE = "id_storepoint"
ITEM = "id_productitem"
OFFER = "id_providerproduct"
PROVIDER = "id_provider"
PAIR = [PRODUCT, STORE]

INPUTS = ("products", "product_items", "store_points", "provider_products")

# Codes for how a product is measured, and for the unit of its pack weight.
SOLD_BY_WEIGHT = 1
SOLD_BY_COUNT = (2, 3)
KILOGRAMS = 1
GRAMS = 2

DEFAULT_QUANTUM = 1.0


def products(tables: Tables) -> DataFrame:
    """Return the product catalogue, keyed by ``id_product``."""
    return tables.products.withColumnRenamed("id", PRODUCT)


def items(tables: Tables) -> DataFrame:
    """Return the store items, keyed by ``id_productitem``."""
    return tables.product_items.withColumnRenamed("id", ITEM)


def get_item_pairs(tables: Tables) -> DataFrame:
    """Map each item to its product and store."""
    return items(tables).select(ITEM, *PAIR)


def get_offer_products(tables: Tables) -> DataFrame:
    """Map each offer to its product."""
    return tables.provider_products.select(col("id").alias(OFFER), PRODUCT)


def join_items(
    log: DataFrame,
    per_item: DataFrame,
    tables: Tables,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a log to a narrow lookup table with at most one row per item; see :func:`lookup_join`."""
    return lookup_join(
        log, per_item, ITEM, tables.row_count("product_items"), how, spread_by
    )


def join_offers(
    log: DataFrame,
    per_offer: DataFrame,
    tables: Tables,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a log to a narrow lookup table with at most one row per offer; see :func:`lookup_join`."""
    return lookup_join(
        log, per_offer, OFFER, tables.row_count("provider_products"), how, spread_by
    )


def sum_over_items(
    totals: DataFrame, per_item: DataFrame, tables: Tables, keys: Sequence[str]
) -> DataFrame:
    """Sum the totals of the items in ``per_item`` by ``keys``, which may include product and store.

    Pre-aggregating a log by item reduces its size and avoids hot keys in the catalogue join.
    """
    sums = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name != ITEM and name not in keys
    ]
    return join_items(totals, per_item, tables).groupBy(*keys).agg(*sums)


def filter_known_products(rows: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose product is in the catalogue, regardless of its status flags."""
    return rows.join(products(tables), PRODUCT, "left_semi")


def get_known_items(tables: Tables) -> DataFrame:
    """Return the product and store of each item whose product is in the catalogue."""
    return filter_known_products(get_item_pairs(tables), tables)


def with_product_names(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``name_product``. Names can be long, so reports add them last to avoid shuffling them."""
    return rows.join(products(tables).select(PRODUCT, "name_product"), PRODUCT)


def get_active_stores(tables: Tables) -> DataFrame:
    """Return the IDs of active stores."""
    return tables.store_points.where("isactive").select(col("id").alias(STORE))


def active_store_count(tables: Tables) -> Column:
    """Count active stores as a scalar subquery. Network-wide percentages are averaged over all active stores."""
    return get_active_stores(tables).agg(count("*")).scalar()


def _is_customer_product() -> Column:
    return ~is_true("deleted") & col("id_internal_type").isNull()


def _is_on_offer() -> Column:
    return col("isactive") & ~is_true("isinsellout")


def get_sellable_items(tables: Tables) -> DataFrame:
    """Return active, non-clearance items of customer-facing products in active stores."""
    return (
        items(tables)
        .where(_is_on_offer())
        .join(get_active_stores(tables), STORE, "left_semi")
        .join(products(tables).where(_is_customer_product()), PRODUCT, "left_semi")
    )


def get_items_with_status(tables: Tables) -> DataFrame:
    """Return :func:`get_known_items` with the provider and an ``is_sellable`` flag; see :func:`get_sellable_items`."""
    is_sellable = is_true(_is_on_offer() & col("is_for_customers") & col("is_open"))
    return (
        items(tables)
        .join(get_active_stores(tables).withColumn("is_open", lit(True)), STORE, "left")
        .join(
            products(tables).select(
                PRODUCT, _is_customer_product().alias("is_for_customers")
            ),
            PRODUCT,
        )
        .select(ITEM, *PAIR, PROVIDER, is_sellable.alias("is_sellable"))
    )


def get_assortment_pairs(tables: Tables) -> DataFrame:
    """Return the pairs that should be on sale: those with a sellable item whose product has an active offer."""
    return (
        get_assortment_quanta(tables)
        .where(col("is_largest") & col(STORE).isNotNull())
        .select(*PAIR)
    )


def get_assortment_products(tables: Tables) -> DataFrame:
    """Return each assortment product with the number of stores that carry it (``n_stores``)."""
    return (
        get_assortment_pairs(tables).groupBy(PRODUCT).agg(count("*").alias("n_stores"))
    )


def get_assortment_product_ids(tables: Tables) -> DataFrame:
    """Return only the assortment's product IDs, for reports that don't otherwise need the quanta."""
    required_dfs = [
        products(tables).where(_is_customer_product()),
        items(tables)
        .where(_is_on_offer())
        .join(get_active_stores(tables), STORE, "left_semi"),
        tables.provider_products.where("isactive"),
    ]
    flagged_dfs = [
        df.select(PRODUCT, lit(1 << bit).alias("met"))
        for bit, df in enumerate(required_dfs)
    ]
    by_product = (
        reduce(DataFrame.union, flagged_dfs)
        .groupBy(PRODUCT)
        .agg(bit_or("met").alias("met"))
    )
    return by_product.where(bit_count("met") == len(required_dfs)).select(PRODUCT)


def get_assortment_stores(tables: Tables) -> DataFrame:
    """Return each assortment store with the number of products it carries (``n_products``)."""
    return (
        get_assortment_pairs(tables).groupBy(STORE).agg(count("*").alias("n_products"))
    )


def active_assortment(tables: Tables) -> DataFrame:
    """Return the assortment pairs with product names."""
    return with_product_names(get_assortment_pairs(tables), tables)


def _quantum(dimension_col: str) -> Column:
    """Return the quantum: one piece, or the pack weight in kilograms. Null for unrecognized codes."""
    unit, weight = col("id_wunit"), col("weight")
    pack_kg = when(unit == KILOGRAMS, weight).when(unit == GRAMS, weight / 1000)
    return when(col(dimension_col) == SOLD_BY_WEIGHT, pack_kg).when(
        col(dimension_col).isin(*SOLD_BY_COUNT), 1.0
    )


def _has_unit_codes() -> Column:
    return col("id_wunit").isNotNull() & col("dimensiontype").isNotNull()


def store_unit_quantum(tables: Tables) -> DataFrame:
    """Return the quantum of each active-store item with non-null unit and dimension codes."""
    valid_items = (
        items(tables)
        .where(_has_unit_codes())
        .join(get_active_stores(tables), STORE, "left_semi")
    )
    quantum = fill_null(_quantum("dimensiontype"), DEFAULT_QUANTUM)
    return filter_known_products(valid_items, tables).select(
        ITEM, *PAIR, quantum.alias("quantum")
    )


def hub_unit_quantum(tables: Tables) -> DataFrame:
    """Return the distinct quanta in each product's current purchase terms. Unknown quanta stay null."""
    current_offers = filter_known_products(
        tables.provider_products.where("is_actual"), tables
    )
    return current_offers.select(
        PRODUCT, _quantum("stock_dimensiontype").alias("quantum")
    ).distinct()


def get_assortment_quanta(tables: Tables) -> DataFrame:
    """Return one row per ``quantum`` for each assortment pair and each assortment product at the hub (null store).

    ``copies`` is the quantum's row count in :func:`store_unit_quantum` or :func:`hub_unit_quantum`. Unknown or missing
    quanta use the default. ``is_largest`` is true for one row per pair or hub product. All log-based metrics depend
    on this result, so it is built in a single pass over the catalogue, without joining its tables, and materialized.
    """
    return tables.once(
        "assortment quanta", lambda: materialize(_build_assortment_quanta(tables))
    )


def _build_assortment_quanta(tables: Tables) -> DataFrame:
    def normalize(
        rows: DataFrame,
        kind: str,
        store: Column,
        is_active: Column,
        has_quantum: Column,
        value: Column,
    ) -> DataFrame:
        columns = (
            lit(kind),
            PRODUCT,
            store,
            is_true(is_active),
            is_true(has_quantum),
            when(has_quantum, value),
        )
        return rows.select(*columns).toDF(
            "kind", *PAIR, "is_live", "has_quantum", "quantum"
        )

    null_store = lit(None).cast("bigint")
    item_quantum = fill_null(_quantum("dimensiontype"), DEFAULT_QUANTUM)
    active_store_items = items(tables).join(
        get_active_stores(tables), STORE, "left_semi"
    )
    offer_cols = col("isactive"), col("is_actual"), _quantum("stock_dimensiontype")
    quanta = (
        normalize(
            active_store_items,
            "item",
            col(STORE),
            _is_on_offer(),
            _has_unit_codes(),
            item_quantum,
        )
        .union(normalize(tables.provider_products, "offer", null_store, *offer_cols))
        .union(
            normalize(
                products(tables),
                "product",
                null_store,
                _is_customer_product(),
                lit(False),
                lit(None),
            )
        )
        .groupBy("kind", *PAIR, "has_quantum", "quantum")
        .agg(bool_or("is_live").alias("is_live"), count("*").alias("n_rows"))
    )

    # After aggregation, a product has one row per store and distinct quantum, regardless of its item count.
    product_window = Window.partitionBy(PRODUCT)
    place_window = Window.partitionBy(*PAIR)
    active_kinds = collect_set(when(col("is_live"), col("kind"))).over(product_window)
    quantum = fill_null("quantum", DEFAULT_QUANTUM)
    return (
        quanta.select(
            *PAIR,
            quantum.alias("quantum"),
            when((col("kind") == "item") & col("has_quantum"), col("n_rows"))
            .otherwise(1)
            .alias("copies"),
            (
                row_number().over(
                    place_window.orderBy(desc("has_quantum"), quantum.desc())
                )
                == 1
            ).alias("is_largest"),
            ((size(active_kinds) == 3) & bool_or("is_live").over(place_window)).alias(
                "is_listed"
            ),
            "has_quantum",
        )
        .where(col("is_listed") & (col("has_quantum") | col("is_largest")))
        .drop("is_listed", "has_quantum")
    )


def get_assortment_items_and_offers(tables: Tables) -> DataFrame:
    """Return items and offers whose events affect the assortment, with the largest ``quantum`` of their pair or hub."""

    def build_lookup() -> DataFrame:
        items_and_offers = get_item_pairs(tables).unionByName(
            get_offer_products(tables), allowMissingColumns=True
        )
        # Use a struct as a null-safe join key, since the hub's store ID is null.
        place_key = struct(*PAIR).alias("place")
        max_quanta = (
            get_assortment_quanta(tables)
            .where("is_largest")
            .select(place_key, "quantum")
        )
        max_places = tables.row_count("product_items") + tables.row_count(
            "provider_products"
        )
        return materialize(
            lookup_join(
                items_and_offers.select("*", place_key), max_quanta, "place", max_places
            ).drop("place")
        )

    return tables.once("assortment owners", build_lookup)


def _with_quantum(rows: DataFrame, quanta: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(quanta, keys, "left").withColumn(
        "quantum", fill_null("quantum", DEFAULT_QUANTUM)
    )


def with_item_quantum(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``quantum`` of each row's item."""
    return _with_quantum(
        rows, store_unit_quantum(tables).select(ITEM, "quantum"), [ITEM]
    )


def with_pair_quantum(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``quantum`` of each row's pair: the largest among its items."""
    return _with_quantum(
        rows,
        tables.once(
            "pair quanta", lambda: _get_max_quantum(store_unit_quantum(tables), PAIR)
        ),
        PAIR,
    )


def with_hub_quantum(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the hub's ``quantum`` for each row's product: the largest in its purchase terms."""
    max_quanta = tables.once(
        "hub quanta", lambda: _get_max_quantum(hub_unit_quantum(tables), [PRODUCT])
    )
    return _with_quantum(rows, max_quanta, [PRODUCT])


def _get_max_quantum(quanta: DataFrame, keys: list[str]) -> DataFrame:
    # One key can hold a third of the items, and Spark only splits skewed joins when both sides are freshly shuffled.
    return materialize(
        quanta.groupBy(*keys).agg(
            F.max(fill_null("quantum", DEFAULT_QUANTUM)).alias("quantum")
        )
    )
