-- The units that each assortment product sold on the days of the forecast, and seven days earlier.
SELECT id_product, day::DATE AS sale_day,
       coalesce(sum(sold) FILTER (date_event::DATE = day), 0)::BIGINT AS actual_units,
       coalesce(sum(sold) FILTER (date_event::DATE = day - INTERVAL 7 DAY), 0)::BIGINT AS week_before
FROM $assortment_products LEFT JOIN $item_changes USING (id_product),
     range(DATE '2024-02-26', DATE '2024-03-04', INTERVAL 1 DAY) days(day)
GROUP BY ALL
