-- What approx_products_flagged estimates.
SELECT id_storepoint, period_kind, date_trunc(period_kind, date_tick)::DATE AS period_start,
       count(*) AS n_ticks, count(DISTINCT id_product) AS n_products
FROM oos_ticks JOIN product_items item ON item.id = id_productitem, unnest(['day', 'week', 'month']) kinds(period_kind)
WHERE ab OR instant
GROUP BY ALL
