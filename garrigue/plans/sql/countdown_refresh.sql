SELECT
    row_id, dep, ville, obs_date, countdown,
    if(obs_date > last_old_day, 'appended', 'closed') AS change_kind
FROM (SELECT *, max(obs_date) OVER () - 90 AS last_old_day FROM days_to_next_fire)
WHERE ville IS NOT NULL AND (obs_date > last_old_day OR next_fire_date > last_old_day)
