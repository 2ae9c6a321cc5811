-- Each of the 56 days reported on.
SELECT date_from, date_from + INTERVAL 1 DAY AS date_to
FROM range(TIMESTAMP '2024-01-08', TIMESTAMP '2024-03-04', INTERVAL 1 DAY) AS days(date_from)
