-- windows: calendar_run_windows
WITH moved AS (
    SELECT date_from, id_product, sum(sold) AS sold, sum(written_off) AS written_off
    FROM $item_changes JOIN windows ON date_event >= date_from AND date_event < date_to
    GROUP BY ALL
)
SELECT id_product, (date_from + INTERVAL '7 days 3 hours')::DATE AS run_date, coalesce(sold, 0)::DOUBLE AS rpr,
       100 * coalesce(written_off, 0) / nullif(greatest(delivered, coalesce(sold + written_off, 0)), 0) AS pwo_total
FROM moved FULL JOIN $supply_by_window USING (date_from, id_product)
WHERE id_product IN (SELECT id FROM products)
