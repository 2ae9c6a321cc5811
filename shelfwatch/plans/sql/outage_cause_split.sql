WITH stores AS (
    SELECT id_product, window_micros, count(*) AS n_stores, sum(out_micros) AS store_micros
    FROM $pair_out_time
    GROUP BY ALL
),
hubs AS (
    SELECT id_product, sum(epoch_us(episode_end) - epoch_us(episode_start)) AS hub_micros
    FROM $hub_outage_episodes
    GROUP BY ALL
),
joint AS (
    SELECT id_product, sum(greatest(
        epoch_us(least(store.episode_end, hub.episode_end))
            - epoch_us(greatest(store.episode_start, hub.episode_start)),
        0
    )) AS joint_micros
    FROM $store_outage_episodes store JOIN $hub_outage_episodes hub USING (id_product)
    GROUP BY ALL
)
SELECT id_product, n_stores, (store_micros - coalesce(joint_micros, 0)) / 1e6 AS store_only_seconds,
       (coalesce(hub_micros, 0) * n_stores - coalesce(joint_micros, 0)) / 1e6 AS hub_only_seconds,
       coalesce(joint_micros, 0) / 1e6 AS both_seconds,
       100 * (1 - coalesce(joint_micros, 0) / (window_micros * n_active)) AS psb_once
FROM stores LEFT JOIN hubs USING (id_product) LEFT JOIN joint USING (id_product), $network
