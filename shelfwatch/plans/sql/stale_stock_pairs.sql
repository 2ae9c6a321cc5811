WITH latest AS (
    SELECT *
    FROM $store_timeline
    WHERE date_event < TIMESTAMP '2024-03-04'
    QUALIFY row_number() OVER (PARTITION BY id_product, id_storepoint ORDER BY date_event DESC, id DESC) = 1
)
SELECT id_product, id_storepoint, date_event AS last_event, instock_count AS last_level,
       CASE WHEN date_event IS NULL THEN 'no_history' WHEN instock_count IS NULL THEN 'unknown_level'
            WHEN instock_count < quantum THEN 'stale_out' ELSE 'stale_in' END AS finding
FROM $active_assortment LEFT JOIN latest USING (id_product, id_storepoint)
WHERE date_event IS NULL OR date_event < TIMESTAMP '2024-03-04' - INTERVAL 14 DAY
