SELECT id_product, id_storepoint, coalesce(sold, 0)::BIGINT AS units_sold, out_micros / 1e6 AS out_seconds,
       units_sold * out_micros / nullif(window_micros - out_micros, 0) AS lost_units
FROM $pair_out_time
LEFT JOIN (
    SELECT id_product, id_storepoint, sum(sold) AS sold
    FROM $item_changes JOIN windows ON date_event >= date_from AND date_event < date_to
    GROUP BY ALL
) USING (id_product, id_storepoint)
