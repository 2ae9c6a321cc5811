-- The store events of known products with their pair's largest quantum, their rank by id and the next one's time.
SELECT event.id, item.id_product, item.id_storepoint, date_event, instock_count, coalesce(largest, 1) AS quantum,
       row_number() OVER timeline AS position, lead(date_event) OVER timeline AS next_event
FROM stock_history event
JOIN product_items item ON item.id = event.id_productitem
LEFT JOIN (SELECT id_product, id_storepoint, max(quantum) AS largest FROM $store_unit_quantum GROUP BY ALL)
    USING (id_product, id_storepoint)
WHERE item.id_product IN (SELECT id FROM products)
WINDOW timeline AS (PARTITION BY item.id_product, item.id_storepoint ORDER BY event.id)
