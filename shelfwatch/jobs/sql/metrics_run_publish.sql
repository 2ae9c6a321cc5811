-- windows: run_window
SELECT DATE '2024-03-04' AS run_date, id_product, psb, pv_ab, pv, k
FROM $score_by_window
FULL JOIN $sale_share_by_window USING (id_product)
FULL JOIN (SELECT id_product, min(k) AS k FROM $correction_by_run GROUP BY ALL) USING (id_product)
