-- The week that each run date of the weekly report looks back on.
SELECT DISTINCT run_date - INTERVAL '7 days 3 hours' AS date_from, run_date - INTERVAL 3 HOUR AS date_to
FROM weekly_dataset
