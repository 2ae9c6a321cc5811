SELECT id_product, pv_ab, ab_share FROM $sale_share_by_window
