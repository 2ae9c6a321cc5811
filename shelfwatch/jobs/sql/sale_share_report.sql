SELECT id_product, name_product, pv_ab, pv FROM $sale_share_by_window JOIN $assortment_products USING (id_product)
