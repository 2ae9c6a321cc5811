SELECT id, id_product, id_storepoint, hub.date_start AS hub_start,
       greatest(store.date_start, hub.date_start, date_from) AS overlap_start,
       least(store.date_end, hub.date_end) AS overlap_end,
       (epoch_us(overlap_end) - epoch_us(overlap_start)) / 1e6 AS overlap_seconds
FROM $store_oos_by_window store
JOIN $active_assortment USING (id_product, id_storepoint)
JOIN $hub_oos_intervals hub USING (id_product)
WHERE overlap_start < overlap_end
