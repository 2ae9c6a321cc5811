-- For each assortment pair and window, every store quantum and interval with every hub quantum and interval.
-- A side without an interval is out for the whole window if its last level says so; else its bounds stay null.
SELECT date_from, date_to, id_product, id_storepoint,
       store_quantum.id_productitem, hub_quantum.quantum AS hub_quantum, store.id AS store_interval,
       store_date, hub_date, store.date_start IS NOT NULL AS store_logged, hub.date_start IS NOT NULL AS hub_logged,
       store_logged OR (
           coalesce(store_date <= date_from, true) AND coalesce(store_level, 0) < coalesce(store_quantum.quantum, 1)
       ) AS store_out,
       hub_logged OR (
           coalesce(hub_date <= date_from, true) AND coalesce(hub_level, 0) < coalesce(hub_quantum.quantum, 1)
       ) AS hub_out,
       CASE WHEN store_out AND hub_out THEN greatest(
           epoch_us(least(store.date_end, hub.date_end, date_to))
               - epoch_us(greatest(store.date_start, hub.date_start, date_from)),
           0
       ) ELSE 0 END AS shared_micros
FROM (SELECT * FROM $active_assortment, windows)
LEFT JOIN $store_unit_quantum store_quantum USING (id_product, id_storepoint)
LEFT JOIN $hub_unit_quantum hub_quantum USING (id_product)
LEFT JOIN $last_levels_by_window USING (date_from, id_product, id_storepoint)
LEFT JOIN $store_oos_by_window store USING (date_from, date_to, id_product, id_storepoint)
LEFT JOIN $hub_oos_by_window hub USING (date_from, date_to, id_product)
