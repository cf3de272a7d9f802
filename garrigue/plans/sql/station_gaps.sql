SELECT
    poste,
    obs_date + 1 AS first_missing,
    lead(obs_date) OVER (PARTITION BY poste ORDER BY obs_date) - 1 AS last_missing,
    (last_missing - obs_date)::INT AS n_days
FROM valid_readings
QUALIFY n_days > 0
