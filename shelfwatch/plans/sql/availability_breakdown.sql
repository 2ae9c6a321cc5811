WITH pairs AS (
    SELECT id_product, id_storepoint, store_logged, hub_logged, store_date, hub_date,
           count(DISTINCT [id_productitem]) FILTER (store_out) AS store_weight,
           count(DISTINCT [hub_quantum]) FILTER (hub_out) AS hub_weight,
           sum(shared_micros)::DOUBLE / 1e6 AS overlap_seconds
    FROM $interval_combinations
    GROUP BY ALL
)
SELECT id_product, id_storepoint,
       CASE WHEN store_logged THEN 'logged' WHEN store_weight = 0 THEN 'in_stock'
            WHEN store_date IS NULL THEN 'no_history' ELSE 'carried_in' END AS store_basis,
       CASE WHEN hub_logged THEN 'logged' WHEN hub_weight = 0 THEN 'in_stock'
            WHEN hub_date IS NULL THEN 'no_history' ELSE 'carried_in' END AS hub_basis,
       overlap_seconds / greatest(store_weight * hub_weight, 1) AS joint_seconds,
       store_weight, hub_weight, overlap_seconds
FROM pairs
