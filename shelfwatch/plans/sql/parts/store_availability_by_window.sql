SELECT date_from, date_to, id_product, id_storepoint, sum(shared_micros) AS lost_micros,
       lost_micros::DOUBLE / 1e6 AS overlap_seconds,
       100 * (1 - overlap_seconds / epoch(date_to - date_from)) AS availability
FROM $interval_combinations
GROUP BY date_from, date_to, id_product, id_storepoint
