-- windows: run_window
SELECT * EXCLUDE (date_from) FROM $supply_by_window
