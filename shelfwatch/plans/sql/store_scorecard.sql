-- windows: report_weeks
SELECT id_storepoint, date_from::DATE AS week_start, count(*) AS n_products, avg(availability) AS mean_availability,
       avg(sale_share) AS mean_sale_share, avg(coalesce(ab_hundredths, 0) / 100) AS mean_ab_share
FROM $store_availability_by_window
JOIN $sale_share_by_store_and_window USING (date_from, id_product, id_storepoint)
LEFT JOIN $tick_share_by_store_and_window USING (date_from, id_product, id_storepoint)
GROUP BY ALL
