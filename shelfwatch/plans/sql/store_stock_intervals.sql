SELECT id, id_product, id_storepoint, date_event AS date_start, coalesce(next_event, date_to) AS date_end,
       instock_count, quantum
FROM $store_timeline, windows
