-- The sale intervals of sellable items from active providers.
SELECT id_productitem, id_product, id_storepoint, date_start, date_end
FROM sale_history
JOIN product_items item ON item.id = id_productitem
WHERE isactive AND NOT coalesce(isinsellout, false)
  AND id_storepoint IN (SELECT id FROM store_points WHERE isactive)
  AND id_provider IN (SELECT id FROM providers WHERE isactive)
  AND id_product IN (SELECT id FROM products WHERE NOT coalesce(deleted, false) AND id_internal_type IS NULL)
