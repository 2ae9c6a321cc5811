-- windows: all_run_windows
WITH weeks AS (
    SELECT weekly_dataset.*, psb
    FROM weekly_dataset JOIN $score_by_window USING (id_product)
    WHERE run_date = (date_to + INTERVAL 3 HOUR)::DATE AND pwo_total IS NOT NULL
), last_entries AS (
    SELECT * FROM applied_corrections QUALIFY id = max(id) OVER (PARTITION BY id_product, run_date)
), changes AS (
    SELECT week.*, k_applied, later.psb - week.psb AS psb_change, later.pwo_total - week.pwo_total AS pwo_change,
           floor(week.pwo_total / 5) AS pwo_band, floor(round(week.psb, 6) / 10) AS psb_band
    FROM weeks week
    JOIN last_entries USING (id_product, run_date)
    JOIN weeks later ON later.id_product = week.id_product AND later.run_date = week.run_date + 7
), effects AS (
    SELECT *, count(*) FILTER (k_applied = 1) OVER alike AS n_controls,
           psb_change - avg(psb_change) FILTER (k_applied = 1) OVER alike AS on_psb,
           pwo_change - avg(pwo_change) FILTER (k_applied = 1) OVER alike AS on_pwo
    FROM changes
    WINDOW alike AS (PARTITION BY run_date, pwo_band, psb_band)
)
SELECT id_product, run_date, k_applied, rpr, pwo_total, psb, n_controls,
       round(on_psb, 9) AS psb_effect, round(on_pwo, 9) AS pwo_effect, round(on_psb - on_pwo, 9) AS gain
FROM effects
WHERE k_applied > 1
