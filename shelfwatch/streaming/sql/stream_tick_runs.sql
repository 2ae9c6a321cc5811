WITH marked AS (
    SELECT *, coalesce(
        date_tick > lag(date_tick) OVER (PARTITION BY id_productitem ORDER BY date_tick) + INTERVAL 20 MINUTE, true
    ) AS is_first
    FROM (SELECT DISTINCT id_productitem, date_tick FROM oos_ticks WHERE ab OR instant)
)
SELECT id_productitem, min(date_tick) AS run_start, max(date_tick) + INTERVAL 15 MINUTE AS run_end, count(*) AS n_times
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY id_productitem ORDER BY date_tick) AS run FROM marked)
GROUP BY id_productitem, run
