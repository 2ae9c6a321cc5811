WITH cut AS (
    SELECT id, id_product, id_storepoint, greatest(date_start, date_from) AS opens, date_end AS closes
    FROM $store_oos_by_window JOIN $active_assortment USING (id_product, id_storepoint)
    WHERE opens < closes
),
marked AS (
    SELECT *, coalesce(opens > max(closes) OVER (
        PARTITION BY id_product, id_storepoint ORDER BY opens, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS is_first
    FROM cut
)
SELECT id_product, id_storepoint, min(opens) AS episode_start, max(closes) AS episode_end,
       (epoch_us(episode_end) - epoch_us(episode_start)) / 1e6 AS out_seconds, count(*) AS n_intervals
FROM (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY id_product, id_storepoint ORDER BY opens, id) AS episode
    FROM marked
)
GROUP BY id_product, id_storepoint, episode
