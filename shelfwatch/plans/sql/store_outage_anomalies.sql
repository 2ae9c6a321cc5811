WITH store_days AS (
    SELECT id_storepoint, stock_day, sum(out_micros)::DOUBLE AS micros, count(*) * 86400e6 / 100 AS one_percent,
           median(micros) OVER (PARTITION BY id_storepoint) AS middle
    FROM $pair_out_time_by_day
    GROUP BY id_storepoint, stock_day
)
SELECT id_storepoint, stock_day, micros / one_percent AS out_share, middle / one_percent AS median_share,
       deviation / one_percent AS median_deviation, micros > middle + 3 * deviation AS is_anomaly
FROM (SELECT *, median(abs(micros - middle)) OVER (PARTITION BY id_storepoint) AS deviation FROM store_days)
