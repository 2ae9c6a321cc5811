-- Each of the eight weeks reported on.
SELECT date_from, date_from + INTERVAL 7 DAY AS date_to
FROM range(TIMESTAMP '2024-01-08', TIMESTAMP '2024-03-04', INTERVAL 7 DAY) AS weeks(date_from)
