WITH durations AS (
    SELECT id_storepoint, ceil(out_seconds / 3600)::INT AS hours, episode_end < date_to AS is_finished
    FROM $store_outage_episodes, windows
    WHERE episode_start > date_from
),
steps AS (
    SELECT id_storepoint, duration_hours, count(*) FILTER (hours >= duration_hours) AS n_at_risk,
           count(*) FILTER (hours = duration_hours AND is_finished) AS n_finished
    FROM (SELECT DISTINCT id_storepoint, hours AS duration_hours FROM durations WHERE is_finished)
    JOIN durations USING (id_storepoint)
    GROUP BY ALL
)
SELECT *, product(1 - n_finished / n_at_risk) OVER (PARTITION BY id_storepoint ORDER BY duration_hours) AS survival
FROM steps
