WITH known AS (
    SELECT 'products' AS target, id FROM products
    UNION ALL SELECT 'store_points', id FROM store_points
    UNION ALL SELECT 'providers', id FROM providers
    UNION ALL SELECT 'product_items', id FROM product_items
    UNION ALL SELECT 'provider_products', id FROM provider_products
),
id_columns(rule_name, target, ids) AS (
    SELECT 'product_items.id_product', 'products', list(id_product) FROM product_items
    UNION ALL SELECT 'provider_products.id_product', 'products', list(id_product) FROM provider_products
    UNION ALL SELECT 'storage_conditions.id_product', 'products', list(id_product) FROM storage_conditions
    UNION ALL SELECT 'weekly_dataset.id_product', 'products', list(id_product) FROM weekly_dataset
    UNION ALL SELECT 'supply_plan.id_product', 'products', list(id_product) FROM supply_plan
    UNION ALL SELECT 'product_items.id_storepoint', 'store_points', list(id_storepoint) FROM product_items
    UNION ALL SELECT 'product_items.id_provider', 'providers', list(id_provider) FROM product_items
    UNION ALL SELECT 'supply_plan.id_provider', 'providers', list(id_provider) FROM supply_plan
    UNION ALL SELECT 'stock_history.id_productitem', 'product_items', list(id_productitem) FROM stock_history
    UNION ALL SELECT 'sale_history.id_productitem', 'product_items', list(id_productitem) FROM sale_history
    UNION ALL SELECT 'oos_ticks.id_productitem', 'product_items', list(id_productitem) FROM oos_ticks
    UNION ALL SELECT 'hub_history.id_providerproduct', 'provider_products', list(id_providerproduct) FROM hub_history
),
dangling AS (
    SELECT rule_name, count(id) AS n_bad
    FROM (SELECT rule_name, target, unnest(ids) AS id FROM id_columns) ANTI JOIN known USING (target, id)
    GROUP BY ALL
)
SELECT rule_name, coalesce(len(ids), 0) AS n_rows, coalesce(n_bad, 0) AS n_bad
FROM id_columns LEFT JOIN dangling USING (rule_name)
UNION ALL
SELECT 'stock_history.instock_count', count(*), count(*) FILTER (coalesce(instock_count, -1) < 0) FROM stock_history
UNION ALL
SELECT 'hub_history.instock_count', count(*), count(*) FILTER (coalesce(instock_count, -1) < 0) FROM hub_history
UNION ALL
SELECT 'sale_history.date_end', count(*), count(*) FILTER (date_end < date_start) FROM sale_history
UNION ALL
SELECT 'oos_ticks.date_tick', count(*), count(*) FILTER (date_tick <> time_bucket(INTERVAL 15 MINUTE, date_tick))
FROM oos_ticks
UNION ALL
SELECT 'storage_conditions.id_shelflifewunit', count(*),
       count(*) FILTER (coalesce(id_shelflifewunit, 0) NOT BETWEEN 8 AND 12)
FROM storage_conditions
