-- windows: run_window
SELECT id_product, pv_ab, pv FROM $sale_share_by_window
