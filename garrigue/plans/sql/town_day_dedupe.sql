SELECT
    dep, ville, obs_date, count(*) AS n_rows,
    any_value(COLUMNS(* EXCLUDE (row_id, dep, ville, obs_date)) ORDER BY row_id)
FROM town_days
WHERE ville IS NOT NULL
GROUP BY dep, ville, obs_date
