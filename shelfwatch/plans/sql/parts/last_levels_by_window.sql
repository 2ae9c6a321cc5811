SELECT * FROM $store_last_by_window LEFT JOIN $hub_last_by_window USING (date_from, id_product)
