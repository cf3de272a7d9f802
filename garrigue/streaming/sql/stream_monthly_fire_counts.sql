SELECT
    departement, year(alert_time)::INT AS annee, month(alert_time)::INT AS mois,
    count(*) AS n_fires, coalesce(sum(surface_m2), 0)::BIGINT AS burnt_m2,
    max(surface_m2) AS largest_m2
FROM (SELECT DISTINCT * FROM timed_fires)
WHERE departement IS NOT NULL AND alert_time IS NOT NULL
GROUP BY 1, 2, 3
