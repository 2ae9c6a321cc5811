-- windows: all_run_windows
-- The gain of the current rule and the highest of any, from trying every gate with every cap on every example.
WITH examples AS (
    SELECT k_applied, pwo_total, rpr, gain, coalesce(smallest_cap, 3.5) AS current_cap
    FROM $correction_effects
    LEFT JOIN (SELECT id_product, min(cap) AS smallest_cap FROM $shelf_life_days GROUP BY ALL) USING (id_product)
    WHERE gain IS NOT NULL
), gates AS (
    SELECT row_number() OVER () AS gate, *
    FROM range(31) a(pwo_limit), range(31) b(pwo_upper), range(0, 501, 25) c(rpr_limit)
    WHERE pwo_limit <= pwo_upper
), gains AS (
    SELECT gate, quarters,
           coalesce(sum(gain) FILTER (4 * k_applied <= quarters AND current_cap = 2), 0) AS gain_1,
           coalesce(sum(gain) FILTER (4 * k_applied <= quarters AND current_cap = 2.5), 0) AS gain_2,
           coalesce(sum(gain) FILTER (4 * k_applied <= quarters AND current_cap = 3), 0) AS gain_3,
           coalesce(sum(gain) FILTER (4 * k_applied <= quarters AND current_cap = 3.5), 0) AS gain_4
    FROM gates LEFT JOIN examples ON pwo_total <= pwo_limit OR pwo_total <= pwo_upper AND rpr >= rpr_limit,
         range(4, 21) caps(quarters)
    GROUP BY ALL
), up_to_2 AS (
    SELECT *, gain_2 + max(gain_1) OVER (PARTITION BY gate ORDER BY quarters) AS best_2 FROM gains
), up_to_3 AS (
    SELECT *, gain_3 + max(best_2) OVER (PARTITION BY gate ORDER BY quarters) AS best_3 FROM up_to_2
), up_to_4 AS (
    SELECT gain_4 + max(best_3) OVER (PARTITION BY gate ORDER BY quarters) AS best_4 FROM up_to_3
)
SELECT count(*) AS n_examples,
       coalesce(
           sum(gain) FILTER (k_applied <= current_cap AND (pwo_total <= 10 OR pwo_total <= 15 AND rpr >= 200)), 0
       ) AS current_gain,
       (SELECT max(best_4) FROM up_to_4) AS tuned_gain
FROM examples
