-- windows: report_weeks
SELECT id_product, date_from::DATE AS week_start, pv_ab, pv FROM $sale_share_by_window
