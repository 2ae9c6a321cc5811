-- windows: february
SELECT 'february' AS call_kind, id_product, name_product, psb, pv_ab, pv
FROM $sale_share_report JOIN $score_by_window USING (id_product)
UNION ALL
SELECT 'default', id_product, name_product, 100, 0, NULL FROM $assortment_products
