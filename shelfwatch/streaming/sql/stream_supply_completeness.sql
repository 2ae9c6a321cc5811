SELECT id_product, date_due::DATE + days_ahead::INT AS run_date, count(*) AS n_lines,
       100 * sum(fact) / nullif(sum(amount), 0) AS supply
FROM $order_lines, range(10) AS candidates(days_ahead)
WHERE date_due >= run_date - INTERVAL '7 days 3 hours' AND date_due < run_date - INTERVAL 3 HOUR
GROUP BY ALL
