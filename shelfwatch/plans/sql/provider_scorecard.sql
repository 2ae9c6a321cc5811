WITH deliveries AS (
    SELECT id_provider, count(*) AS n_lines, count(*) FILTER (fact < amount) AS n_short,
           100 * sum(fact) / nullif(sum(amount), 0) AS supply
    FROM $order_lines JOIN windows ON date_due >= date_from AND date_due < date_to
    GROUP BY ALL
),
shelves AS (
    SELECT id_provider, count(*) AS n_pairs, avg(availability) AS mean_availability
    FROM (SELECT DISTINCT id_provider, id_product, id_storepoint FROM product_items)
    JOIN $store_availability USING (id_product, id_storepoint)
    GROUP BY ALL
)
SELECT id_provider, coalesce(n_lines, 0) AS n_lines, coalesce(n_short, 0) AS n_short, supply,
       coalesce(n_pairs, 0) AS n_pairs, mean_availability
FROM (SELECT id AS id_provider FROM providers)
LEFT JOIN deliveries USING (id_provider)
LEFT JOIN shelves USING (id_provider)
