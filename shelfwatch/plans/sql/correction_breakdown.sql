-- windows: run_window
SELECT id_product, rpr, pwo_total, psb, supply, shelf_days, estimate, raw_k, cap, k,
       CASE WHEN NOT is_corrected THEN 'rule_off' WHEN 0 IN (supply, psb) THEN 'zero_input'
            WHEN psb IS NULL THEN 'no_score' WHEN raw_k > cap THEN 'capped' ELSE 'ratio' END AS reason
FROM $correction_by_run
