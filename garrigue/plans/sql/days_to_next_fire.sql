SELECT
    row_id, dep, ville, obs_date,
    min(if(feux = 1 AND ville IS NOT NULL, obs_date, NULL))
        OVER (PARTITION BY dep, ville ORDER BY obs_date DESC) AS next_fire_date,
    (next_fire_date - obs_date)::INT AS countdown,
    (countdown IS NOT NULL)::INT AS fire_ahead
FROM town_days
