-- windows: all_run_windows
SELECT run_date, id_product, psb, supply, min(k) AS k FROM $correction_by_run GROUP BY ALL
