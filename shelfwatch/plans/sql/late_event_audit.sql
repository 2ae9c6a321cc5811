SELECT log_name, id, id_product, id_storepoint, date_event,
       (epoch_us(max(date_event) OVER booked_so_far) - epoch_us(date_event)) / 1e6 AS late_seconds
FROM (
    SELECT 'store' AS log_name, * FROM $store_timeline UNION ALL BY NAME SELECT 'hub' AS log_name, * FROM $hub_timeline
)
WINDOW booked_so_far AS (PARTITION BY log_name, id_product, id_storepoint ORDER BY id)
QUALIFY late_seconds > 0
