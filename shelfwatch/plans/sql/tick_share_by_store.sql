SELECT id_product, id_storepoint, n_ticks, ab_hundredths / 100 AS ab_share, instant_hundredths / 100 AS instant_share,
       (ab_hundredths + instant_hundredths) / 100 AS total_share
FROM $tick_share_by_store_and_window
