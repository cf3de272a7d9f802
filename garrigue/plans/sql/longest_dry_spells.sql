SELECT
    dep, ville, year(min(obs_date))::INT AS annee, min(obs_date) AS first_day,
    max(obs_date) AS last_day, count(*)::INT AS n_days, sum(burnt)::INT AS fire_days
FROM (
    SELECT
        dep, ville, obs_date, max(feux) AS burnt,
        obs_date - (row_number() OVER (PARTITION BY dep, ville ORDER BY obs_date))::INT AS spell
    FROM town_days
    WHERE ville IS NOT NULL
    GROUP BY dep, ville, obs_date
    HAVING min(rr) = 0 AND max(rr) = 0
)
GROUP BY dep, ville, spell
QUALIFY row_number() OVER (PARTITION BY dep, ville, annee ORDER BY n_days DESC, first_day) = 1
