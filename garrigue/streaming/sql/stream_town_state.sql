SELECT
    dep, ville, count(*) AS n_rows, max(obs_date) AS last_day,
    coalesce(any_value(dry_days ORDER BY obs_date DESC, row_id DESC), 0) AS dry_days,
    coalesce(any_value(hot_days ORDER BY obs_date DESC, row_id DESC), 0) AS hot_days,
    max(obs_date) FILTER (feux = 1) AS last_fire_date,
    (last_day - last_fire_date)::INT AS days_since_fire
FROM town_day_features
WHERE ville IS NOT NULL
GROUP BY dep, ville
