SELECT
    *,
    lead(fire_date) OVER (PARTITION BY code_insee ORDER BY fire_date) AS next_fire_date,
    (next_fire_date - fire_date)::INT AS wait_days
FROM (
    SELECT code_insee, alert_time::DATE AS fire_date, count(DISTINCT numero) AS n_fires
    FROM timed_fires
    WHERE code_insee IS NOT NULL AND alert_time IS NOT NULL
    GROUP BY ALL
)
