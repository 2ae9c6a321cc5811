-- windows: off_hour_window
SELECT id_storepoint,
       CASE WHEN sale_micros IS NULL THEN if(actual = 0, 'outside', 'lost')
            WHEN sale_micros < 0 THEN 'negative'
            WHEN sale_micros < actual THEN 'shortened'
            ELSE 'exact' END AS outcome,
       count(*) AS n_rows, coalesce(sum(sale_micros), 0) / 1e6 AS reported_seconds, sum(actual) / 1e6 AS actual_seconds
FROM (
    SELECT *, greatest(epoch_us(least(date_end, date_to)) - epoch_us(greatest(date_start, date_from)), 0) AS actual
    FROM $clamped_sales_by_window
)
GROUP BY ALL
