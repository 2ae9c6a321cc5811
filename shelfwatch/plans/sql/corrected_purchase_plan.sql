-- windows: run_window
SELECT id_product, count(*) AS n_lines, k, sum(amount) AS ordered,
       sum(ceil(round(amount * k / package, 6)) * package) AS corrected
FROM (
    SELECT id_product, amount, coalesce(k, 1) AS k, if(package_count > 0, package_count, 1) AS package
    FROM $order_lines
    LEFT JOIN (SELECT id_product, min(k) AS k FROM $correction_by_run WHERE k > 0 GROUP BY ALL) USING (id_product)
    WHERE date_due >= TIMESTAMP '2024-03-04' AND date_due < TIMESTAMP '2024-03-11' AND amount > 0
)
GROUP BY id_product, k
