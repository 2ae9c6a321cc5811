WITH pair_days AS (
    SELECT id_product, id_storepoint, stock_day, coalesce(sold, 0) AS sold, 1 - out_micros / 86400e6 AS in_stock
    FROM $pair_out_time_by_day
    LEFT JOIN (
        SELECT id_product, id_storepoint, date_event::DATE AS stock_day, sum(sold) AS sold
        FROM $item_changes
        GROUP BY ALL
    ) USING (id_product, id_storepoint, stock_day)
)
SELECT id_product, id_storepoint, count(*) FILTER (in_stock >= 0.5) AS n_days,
       list_reduce(
           list(sold / in_stock ORDER BY stock_day) FILTER (in_stock >= 0.5), lambda rate, x: 0.8 * rate + 0.2 * x
       ) AS demand_rate
FROM pair_days
GROUP BY id_product, id_storepoint
