-- The weeks that the eight runs of the reporting calendar look back on.
SELECT date_from, date_from + INTERVAL 7 DAY AS date_to
FROM range(TIMESTAMP '2024-01-07 21:00:00', TIMESTAMP '2024-03-03 21:00:00', INTERVAL 7 DAY) AS weeks(date_from)
