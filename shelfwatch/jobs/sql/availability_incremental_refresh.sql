-- windows: report_weeks
SELECT id_product, date_from::DATE AS week_start, psb FROM $score_by_window
