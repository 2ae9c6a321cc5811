SELECT id_storepoint, week_start,
       row_number() OVER (PARTITION BY id_storepoint, week_start ORDER BY micros DESC, id_product)::INT AS place,
       id_product, name_product, micros / 1e6 AS out_seconds
FROM (
    SELECT id_storepoint, date_trunc('week', stock_day)::DATE AS week_start, id_product, name_product,
           sum(out_micros) AS micros
    FROM $pair_out_time_by_day
    GROUP BY ALL
)
WHERE micros > 0
QUALIFY place <= 10
