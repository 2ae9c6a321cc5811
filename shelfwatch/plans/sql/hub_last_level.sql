SELECT * EXCLUDE (date_from) FROM $hub_last_by_window
