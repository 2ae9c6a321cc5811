-- The number of stores that are out only rises where an episode starts, so those instants are all that matter.
WITH instants AS (
    SELECT id_product, instant, count(*) AS stores_out, min(episode_end) AS first_back
    FROM (SELECT DISTINCT id_product, episode_start AS instant FROM $store_outage_episodes)
    JOIN $store_outage_episodes USING (id_product)
    WHERE episode_start <= instant AND instant < episode_end
    GROUP BY ALL
)
SELECT id_product, n_stores, max(stores_out) AS peak_stores,
       first(instant ORDER BY stores_out DESC, instant) AS peak_start,
       sum(if(stores_out = n_stores, epoch_us(first_back) - epoch_us(instant), 0)) / 1e6 AS all_out_seconds
FROM instants JOIN $assortment_products USING (id_product)
GROUP BY ALL
