-- The week that the run of 2024-03-04 looks back on.
SELECT TIMESTAMP '2024-02-25 21:00:00' AS date_from, TIMESTAMP '2024-03-03 21:00:00' AS date_to
