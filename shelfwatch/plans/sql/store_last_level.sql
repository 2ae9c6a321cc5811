SELECT * EXCLUDE (date_from) FROM $store_last_by_window
