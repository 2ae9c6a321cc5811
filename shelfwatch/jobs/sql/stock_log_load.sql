WITH events AS (
    SELECT 'store' AS log_name, event.id, date_event, instock_count, id_product
    FROM stock_history event LEFT JOIN product_items item ON item.id = id_productitem
    UNION ALL
    SELECT 'hub', event.id, date_event, instock_count, id_product
    FROM hub_history event LEFT JOIN provider_products offer ON offer.id = id_providerproduct
)
SELECT log_name, date_event::DATE AS event_day,
       CASE WHEN id_product IS NULL THEN 'unknown_owner'
            WHEN id_product NOT IN (SELECT id FROM products) THEN 'unknown_product' ELSE 'loaded' END AS load_status,
       count(*) AS n_rows, count(*) - count(instock_count) AS n_null_levels, min(id) AS min_id, max(id) AS max_id
FROM events
GROUP BY 1, 2, 3
