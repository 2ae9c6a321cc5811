-- Every assortment pair with the microseconds of its store episodes and of the window.
SELECT id_product, id_storepoint, coalesce(sum(epoch_us(episode_end) - epoch_us(episode_start)), 0) AS out_micros,
       epoch_us(date_to) - epoch_us(date_from) AS window_micros
FROM $active_assortment LEFT JOIN $store_outage_episodes USING (id_product, id_storepoint), windows
GROUP BY ALL
