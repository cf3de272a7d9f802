SELECT
    row_id, dep, ville, obs_date,
    countdown IS NOT NULL AS has_event,
    coalesce(countdown, 0) AS duration,
    coalesce(countdown, max(obs_date) OVER (PARTITION BY dep, ville) - obs_date)::INT
        AS observed_days
FROM days_to_next_fire
WHERE ville IS NOT NULL
