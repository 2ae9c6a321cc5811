-- The delivered order lines of the held-out weeks, and whether they were short.
SELECT id_product, id_provider, date_due, amount AS ordered, fact < amount AS is_short
FROM $order_lines
WHERE amount > 0 AND fact IS NOT NULL AND date_due >= TIMESTAMP '2024-02-19'
