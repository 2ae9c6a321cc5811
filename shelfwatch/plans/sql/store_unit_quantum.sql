SELECT id AS id_productitem, id_product, id_storepoint,
       coalesce(CASE [dimensiontype, id_wunit] WHEN [1, 1] THEN weight WHEN [1, 2] THEN weight / 1000 END, 1) AS quantum
FROM product_items
WHERE id_wunit IS NOT NULL AND dimensiontype IS NOT NULL
  AND id_product IN (SELECT id FROM products)
  AND id_storepoint IN (SELECT id FROM store_points WHERE isactive)
