WITH timelines AS (
    SELECT 'store' AS log_name, id, id_product, id_storepoint, date_event, next_event FROM $store_timeline
    UNION ALL
    SELECT 'hub', id, id_product, NULL, date_event, next_event FROM $hub_timeline
), archived AS (
    SELECT log_name, id, 'archive' AS tier
    FROM timelines
    QUALIFY max(date_event) OVER (PARTITION BY id_product, id_storepoint ORDER BY id) < TIMESTAMP '2024-02-05'
        AND next_event < TIMESTAMP '2024-02-05'
), events AS (
    SELECT 'store' AS log_name, id, date_event FROM stock_history
    UNION ALL
    SELECT 'hub', id, date_event FROM hub_history
)
SELECT log_name, coalesce(archived.tier, 'live') AS tier, date_event::DATE AS event_day,
       count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM events LEFT JOIN archived USING (log_name, id)
GROUP BY ALL
