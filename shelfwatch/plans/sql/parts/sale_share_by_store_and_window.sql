SELECT date_from, date_to, id_product, id_storepoint, coalesce(sum(sale_micros), 0) AS micros,
       micros::DOUBLE / 1e6 AS sale_seconds, 100 * sale_seconds / epoch(date_to - date_from) AS sale_share
FROM (SELECT * FROM $active_assortment, windows)
LEFT JOIN $clamped_sales_by_window USING (date_from, date_to, id_product, id_storepoint)
GROUP BY date_from, date_to, id_product, id_storepoint
