"""The declared schemas of the input tables. All timestamps are wall-clock times without a time zone."""

SCHEMAS = {
    # The product catalogue. Products with an internal type are not sold to customers.
    "products": "id bigint, name_product string, deleted boolean, id_internal_type int",
    # A product as listed in one store. A store may list one product under several items.
    "product_items": (
        "id bigint, id_product bigint, id_storepoint bigint, id_wunit int, dimensiontype int, weight double, "
        "id_provider bigint, isactive boolean, isinsellout boolean"
    ),
    "store_points": "id bigint, isactive boolean",
    "providers": "id bigint, isactive boolean",
    # A provider offer under which the hub buys a product.
    "provider_products": (
        "id bigint, id_product bigint, isactive boolean, stock_dimensiontype int, id_wunit int, weight double, "
        "is_actual boolean, purchase_correctioncoef double"
    ),
    # Store and hub change logs with the stock level after each event. Ids increase in the order events are recorded.
    "stock_history": "id bigint, id_productitem bigint, date_event timestamp_ntz, id_type int, instock_count int",
    "hub_history": "id bigint, id_providerproduct bigint, date_event timestamp_ntz, id_type int, instock_count int",
    # Intervals in which an item was on sale. The end is null while the interval is open.
    "sale_history": "id_productitem bigint, date_start timestamp_ntz, date_end timestamp_ntz",
    # Items that appear to be out of stock, sampled by a monitor every 15 minutes.
    "oos_ticks": "id_productitem bigint, date_tick timestamp_ntz, ab boolean, instant boolean",
    "storage_conditions": "id_product bigint, id_shelflifewunit int, shelflife int",
    # An upstream report whose two metrics determine whether the purchase correction applies.
    "weekly_dataset": "id_product bigint, run_date date, rpr double, pwo_total double",
    # The hub's purchase order lines.
    "supply_plan": (
        "id_product bigint, id_provider bigint, date_due timestamp_ntz, fact double, purchase_nominal double, "
        "package_count double, count_original double"
    ),
    # Multipliers that buyers applied in the week starting on a run date. For duplicates, the highest id is used.
    "applied_corrections": "id bigint, id_product bigint, run_date date, k_applied double",
}
