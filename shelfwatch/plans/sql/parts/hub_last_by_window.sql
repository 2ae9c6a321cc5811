-- If n hub events of a product are dated before a window's end, its n-th event by id.
SELECT date_from, id_product, date_event AS hub_date, instock_count AS hub_level
FROM (
    SELECT date_from, id_product, count(*) AS position
    FROM $hub_timeline JOIN windows ON date_event < date_to
    GROUP BY ALL
)
JOIN $hub_timeline USING (id_product, position)
