WITH item_stocks AS (
    SELECT id_product, id_storepoint, greatest(instock_count, 0) AS stock
    FROM stock_history event JOIN product_items item ON item.id = id_productitem, windows
    WHERE instock_count IS NOT NULL AND date_event < date_to
    QUALIFY row_number() OVER (PARTITION BY id_productitem ORDER BY date_event DESC, event.id DESC) = 1
), hub_stocks AS (
    SELECT id_product, greatest(instock_count, 0) AS at_hub
    FROM hub_history event JOIN provider_products offer ON offer.id = id_providerproduct, windows
    WHERE instock_count IS NOT NULL AND date_event < date_to
    QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY date_event DESC, event.id DESC) = 1
), needs AS (
    SELECT id_product, id_storepoint, coalesce(in_store, 0)::BIGINT AS store_stock,
           coalesce(at_hub, 0)::BIGINT AS hub_stock,
           ceil(round(least(0.8 * shortest, 7) * coalesce(demand_rate, 0), 6))::BIGINT AS wanted,
           greatest(wanted - store_stock, 0) AS need
    FROM $smoothed_demand_rate
    LEFT JOIN (SELECT id_product, id_storepoint, sum(stock) AS in_store FROM item_stocks GROUP BY ALL)
        USING (id_product, id_storepoint)
    LEFT JOIN hub_stocks USING (id_product)
    LEFT JOIN (SELECT id_product, min(shelf_days) AS shortest FROM $shelf_life_days GROUP BY ALL) USING (id_product)
), parts AS (
    SELECT *, hub_stock::HUGEINT * need // nullif(total, 0) AS whole,
           hub_stock::HUGEINT * need % nullif(total, 0) AS remainder
    FROM (SELECT *, sum(need) OVER (PARTITION BY id_product) AS total FROM needs)
)
SELECT id_product, id_storepoint, store_stock, hub_stock, need,
       if(hub_stock >= total, need, whole + if(
           row_number() OVER (PARTITION BY id_product ORDER BY remainder DESC, id_storepoint)
               <= hub_stock - sum(whole) OVER (PARTITION BY id_product), 1, 0
       ))::BIGINT AS allocated
FROM parts
