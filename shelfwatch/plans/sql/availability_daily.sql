-- windows: report_days
SELECT id_product, date_from::DATE AS score_day, psb,
       CASE WHEN count(*) OVER last_days = 7 THEN avg(psb) OVER last_days END AS psb_7d
FROM $score_by_window
WINDOW last_days AS (PARTITION BY id_product ORDER BY date_from ROWS 6 PRECEDING)
