-- If n events of a pair are dated before a window's end, its n-th event by id.
SELECT date_from, id_product, id_storepoint, date_event AS store_date, instock_count AS store_level
FROM (
    SELECT date_from, id_product, id_storepoint, count(*) AS position
    FROM $store_timeline JOIN windows ON date_event < date_to
    GROUP BY ALL
)
JOIN $store_timeline USING (id_product, id_storepoint, position)
