SELECT DISTINCT id_product,
       CASE stock_dimensiontype
           WHEN 1 THEN CASE id_wunit WHEN 1 THEN weight WHEN 2 THEN weight / 1000 END
           WHEN 2 THEN 1
           WHEN 3 THEN 1
       END AS quantum
FROM provider_products
WHERE is_actual AND id_product IN (SELECT id FROM products)
