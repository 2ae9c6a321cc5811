SELECT id_product, id_storepoint, overlap_seconds, availability FROM $store_availability_by_window
