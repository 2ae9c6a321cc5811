WITH cut AS (
    SELECT id_product, greatest(date_start, date_from) AS opens, date_end AS closes, count(*) AS n
    FROM $hub_oos_by_window JOIN $assortment_products USING (id_product)
    WHERE opens < closes
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(opens > max(closes) OVER (
        PARTITION BY id_product ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS is_first
    FROM cut
)
SELECT id_product, min(opens) AS episode_start, max(closes) AS episode_end,
       (epoch_us(episode_end) - epoch_us(episode_start)) / 1e6 AS out_seconds, sum(n)::BIGINT AS n_intervals
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY id_product ORDER BY opens, closes) AS episode FROM marked)
GROUP BY id_product, episode
