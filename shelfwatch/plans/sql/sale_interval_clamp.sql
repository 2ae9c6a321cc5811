SELECT id_productitem, id_product, id_storepoint, date_start, date_end, new_start, new_end,
       sale_micros IS NOT NULL AS is_counted
FROM $clamped_sales_by_window
