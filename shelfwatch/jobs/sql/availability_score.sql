SELECT id_product, name_product, psb
FROM $score_by_window JOIN $assortment_products USING (id_product)
ORDER BY id_product
