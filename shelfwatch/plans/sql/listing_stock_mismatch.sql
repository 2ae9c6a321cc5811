WITH listed AS (
    SELECT id_product, id_storepoint, sum(epoch_us(spell_end) - epoch_us(spell_start)) AS micros
    FROM $sale_spells
    GROUP BY ALL
),
listed_out AS (
    SELECT id_product, id_storepoint,
           sum(epoch_us(least(spell_end, episode_end)) - epoch_us(greatest(spell_start, episode_start))) AS micros
    FROM $sale_spells JOIN $store_outage_episodes USING (id_product, id_storepoint)
    WHERE spell_start < episode_end AND episode_start < spell_end
    GROUP BY ALL
),
pairs AS (
    SELECT pair.*, coalesce(listed.micros, 0) AS listed_micros, coalesce(listed_out.micros, 0) AS both_micros
    FROM $pair_out_time pair
    LEFT JOIN listed USING (id_product, id_storepoint)
    LEFT JOIN listed_out USING (id_product, id_storepoint)
)
SELECT id_product, id_storepoint, both_micros / 1e6 AS listed_out_seconds,
       (listed_micros - both_micros) / 1e6 AS listed_ok_seconds,
       (out_micros - both_micros) / 1e6 AS unlisted_out_seconds,
       (window_micros - listed_micros - out_micros + both_micros) / 1e6 AS unlisted_ok_seconds
FROM pairs
