-- A window that neither starts nor ends on the hour.
SELECT TIMESTAMP '2024-02-01 09:30:00' AS date_from, TIMESTAMP '2024-03-01 18:45:00' AS date_to
