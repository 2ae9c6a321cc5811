SELECT id_storepoint, date_trunc('hour', date_tick) AS hour_start, count(*) AS n_ticks,
       count(DISTINCT id_productitem) AS n_items, 15 * count(*) FILTER (ab) AS ab_minutes,
       15 * count(*) FILTER (instant) AS instant_minutes
FROM oos_ticks JOIN product_items item ON item.id = id_productitem
GROUP BY ALL
