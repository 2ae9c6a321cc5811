WITH main_providers AS (
    SELECT id_product, id_provider
    FROM product_items
    WHERE id_provider IS NOT NULL
    GROUP BY id_product, id_provider
    QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY count(*) DESC, id_provider) = 1
),
episodes AS (
    SELECT id_provider, id_product, epoch_us(episode_start) AS opens, epoch_us(episode_end) AS closes,
           sum(closes - opens) OVER (PARTITION BY id_product) AS total
    FROM $hub_outage_episodes JOIN main_providers USING (id_product)
),
product_pairs AS (
    SELECT a.id_product AS product_a, b.id_product AS product_b, id_provider, a.total + b.total AS totals,
           sum(greatest(least(a.closes, b.closes) - greatest(a.opens, b.opens), 0)) AS shared
    FROM episodes a JOIN episodes b USING (id_provider)
    WHERE a.id_product < b.id_product
    GROUP BY ALL
)
SELECT product_a, product_b, id_provider, shared / 1e6 AS shared_seconds, shared / (totals - shared) AS similarity
FROM product_pairs
WHERE similarity >= 0.25
