SELECT id_product, id_storepoint, id, date_event, instock_count, instock_count < quantum AS is_out, position AS n_events
FROM $store_timeline
WHERE next_event IS NULL
