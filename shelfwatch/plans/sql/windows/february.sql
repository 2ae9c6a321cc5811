SELECT TIMESTAMP '2024-02-01' AS date_from, TIMESTAMP '2024-03-01' AS date_to
