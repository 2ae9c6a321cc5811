SELECT id_product, id_storepoint, greatest(count(quantum), 1) AS store_rows, coalesce(n_hub, 1) AS hub_rows,
       store_rows * hub_rows AS multiplier, count(DISTINCT quantum) > 1 AS mixed_quanta
FROM $active_assortment
LEFT JOIN $store_unit_quantum USING (id_product, id_storepoint)
LEFT JOIN (SELECT id_product, count(*) AS n_hub FROM $hub_unit_quantum GROUP BY ALL) USING (id_product)
GROUP BY id_product, id_storepoint, n_hub
HAVING multiplier > 1
