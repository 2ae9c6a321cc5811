SELECT DISTINCT item.id_product, item.id_storepoint, product.name_product
FROM product_items item
JOIN products product ON product.id = item.id_product
WHERE item.isactive AND NOT coalesce(item.isinsellout, false)
  AND NOT coalesce(product.deleted, false) AND product.id_internal_type IS NULL
  AND item.id_product IN (SELECT id_product FROM provider_products WHERE isactive)
  AND item.id_storepoint IN (SELECT id FROM store_points WHERE isactive)
