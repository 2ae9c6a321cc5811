-- windows: report_weeks
WITH scores AS (
    SELECT *, lag(psb) OVER (PARTITION BY id_product ORDER BY date_from) AS previous_psb FROM $score_by_window
),
rises AS (
    SELECT *, lost_micros - lag(lost_micros) OVER (PARTITION BY id_product, id_storepoint ORDER BY date_from) AS rise
    FROM $store_availability_by_window
),
worst AS (
    SELECT date_from, id_product, first(id_storepoint ORDER BY rise DESC, id_storepoint) AS worst_storepoint
    FROM rises
    GROUP BY ALL
)
SELECT id_product, date_from::DATE AS week_start, psb, previous_psb, supply, worst_storepoint
FROM scores JOIN worst USING (date_from, id_product) LEFT JOIN $supply_by_window USING (date_from, id_product)
WHERE round(previous_psb - psb, 6) >= 5
