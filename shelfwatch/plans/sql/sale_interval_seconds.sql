SELECT id_productitem, id_product, id_storepoint, new_start, new_end, sale_micros / 1e6 AS sale_seconds
FROM $clamped_sales_by_window
WHERE sale_micros IS NOT NULL
