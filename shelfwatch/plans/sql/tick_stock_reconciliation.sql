WITH levels AS (
    SELECT id_productitem, date_event, instock_count
    FROM stock_history
    QUALIFY row_number() OVER (PARTITION BY id_productitem, date_event ORDER BY id DESC) = 1
)
SELECT item.id_storepoint, date_tick::DATE AS tick_day,
       CASE WHEN instock_count IS NULL THEN 'unknown' WHEN instock_count < coalesce(quantum, 1) THEN 'out'
            ELSE 'in' END AS log_state,
       count(*) AS n_ticks, count(*) FILTER (ab OR instant) AS n_flagged
FROM oos_ticks tick
ASOF LEFT JOIN levels ON levels.id_productitem = tick.id_productitem AND date_tick >= date_event
JOIN product_items item ON item.id = tick.id_productitem
LEFT JOIN $store_unit_quantum own ON own.id_productitem = item.id
GROUP BY ALL
