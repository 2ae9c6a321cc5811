-- The stocked items of each held-out day, and whether they ran out within 48 hours of its end.
-- windows: report_days
SELECT snapshot.id_productitem, stock_day, EXISTS (
    FROM stock_history event
    WHERE event.id_productitem = snapshot.id_productitem AND instock_count < coalesce(quantum, 1)
      AND date_event >= stock_day + INTERVAL 1 DAY AND date_event < stock_day + INTERVAL 3 DAY
) AS ran_out
FROM $daily_stock_snapshot snapshot LEFT JOIN $store_unit_quantum USING (id_productitem)
WHERE closing_level >= coalesce(quantum, 1) AND stock_day >= DATE '2024-02-26'
