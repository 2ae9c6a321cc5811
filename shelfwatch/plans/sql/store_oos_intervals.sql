SELECT * EXCLUDE (date_from, date_to) FROM $store_oos_by_window
