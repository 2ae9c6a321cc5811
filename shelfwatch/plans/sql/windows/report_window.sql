-- The eight weeks reported on as one window.
SELECT TIMESTAMP '2024-01-08' AS date_from, TIMESTAMP '2024-03-04' AS date_to
