SELECT id_product, id_storepoint, hub.episode_end AS hub_back, store.episode_end AS store_back,
       (epoch_us(store_back) - epoch_us(hub_back)) / 1e6 AS lag_seconds, store_back = date_to AS still_out
FROM $hub_outage_episodes hub JOIN $store_outage_episodes store USING (id_product), windows
WHERE hub_back < date_to AND store.episode_start < hub_back AND hub_back <= store_back
