-- The order lines with their ordered amount.
SELECT *, coalesce(purchase_nominal * package_count, count_original) AS amount FROM supply_plan
