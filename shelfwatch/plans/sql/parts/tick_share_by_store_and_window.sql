-- The shares in whole hundredths of a percent. Halves are rounded up in whole-number arithmetic.
SELECT date_from, id_product, id_storepoint, count(*) AS n_ticks, epoch(date_to - date_from)::BIGINT AS window_seconds,
       (count(*) FILTER (ab) * 900 * 10000 * 2 + window_seconds) // (2 * window_seconds) AS ab_hundredths,
       (count(*) FILTER (instant) * 900 * 10000 * 2 + window_seconds) // (2 * window_seconds) AS instant_hundredths
FROM oos_ticks
JOIN product_items item ON item.id = id_productitem
JOIN windows ON date_tick >= date_from AND date_tick < date_to
WHERE id_product IN (SELECT id FROM products)
GROUP BY date_from, date_to, id_product, id_storepoint
