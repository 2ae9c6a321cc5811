SELECT id_product, id_storepoint, sale_seconds, sale_share FROM $sale_share_by_store_and_window
