WITH hours AS (
    SELECT unnest(range(date_from, date_to, INTERVAL 1 HOUR)) AS hour_start FROM windows
),
out_time AS (
    SELECT id_storepoint, hour_start, sum(
        epoch_us(least(episode_end, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(episode_start, hour_start))
    ) AS micros
    FROM $store_outage_episodes JOIN hours ON episode_start < hour_start + INTERVAL 1 HOUR AND episode_end > hour_start
    GROUP BY ALL
)
SELECT id_storepoint, isodow(hour_start)::INT AS day_of_week, hour(hour_start)::INT AS hour_of_day,
       coalesce(sum(micros), 0) / 1e6 AS out_seconds, 100 * out_seconds / (n_products * 8 * 3600) AS out_share
FROM (SELECT * FROM $assortment_stores, hours) LEFT JOIN out_time USING (id_storepoint, hour_start)
GROUP BY id_storepoint, n_products, day_of_week, hour_of_day
