SELECT id_product,
       CASE WHEN n_stores IS NULL THEN 'hub_only' WHEN count(date_end) = 0 THEN 'assortment_only'
            ELSE 'both' END AS coverage,
       coalesce(n_stores, 0) AS n_stores, count(date_end) AS n_hub_intervals, max(date_end) AS last_end
FROM $assortment_products product FULL JOIN $hub_oos_intervals USING (id_product)
GROUP BY id_product, product.n_stores
