-- The multipliers of the run dates whose weeks are the windows, with a row for each storage condition.
WITH inputs AS (
    SELECT run_date, id_product, rpr, pwo_total, psb, coalesce(supply, 100) AS supply, shelf_days,
           coalesce(cap, 3.5) AS cap, coalesce(pwo_total <= if(rpr >= 200, 15, 10), false) AS is_corrected
    FROM weekly_dataset
    JOIN windows ON run_date = (date_to + INTERVAL 3 HOUR)::DATE
    LEFT JOIN $score_by_window USING (date_from, id_product)
    LEFT JOIN $supply_by_window USING (date_from, id_product)
    LEFT JOIN $shelf_life_days USING (id_product)
)
SELECT *, if(0 IN (supply, psb), 100, 100 * psb / supply) AS estimate, if(is_corrected, 100 / estimate, 1) AS raw_k,
       if(raw_k > cap, cap, raw_k) AS k
FROM inputs
