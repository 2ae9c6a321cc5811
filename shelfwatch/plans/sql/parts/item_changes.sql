-- Each item's events with a level in order of time, with the change of level and the next one's time.
SELECT id_productitem, id_product, id_storepoint, date_event, id_type, instock_count,
       coalesce(instock_count::BIGINT - lag(instock_count) OVER timeline, 0) AS change,
       if(id_type = 1 AND change < 0, -change, 0) AS sold,
       if(id_type = 2 AND change > 0, change, 0) AS received,
       if(id_type = 3 AND change < 0, -change, 0) AS written_off,
       lead(date_event) OVER timeline AS next_event
FROM stock_history event JOIN product_items item ON item.id = id_productitem
WHERE instock_count IS NOT NULL
WINDOW timeline AS (PARTITION BY id_productitem ORDER BY date_event, event.id)
