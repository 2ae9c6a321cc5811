SELECT * EXCLUDE (date_from, date_to) FROM $hub_oos_by_window
