SELECT * EXCLUDE (date_from) FROM $last_levels_by_window
