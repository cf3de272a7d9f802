SELECT
    dep, year(obs_date)::INT AS annee, month(obs_date)::INT AS mois, count(row_id) AS n_readings,
    avg(rr) AS mean_rr, avg(tx) AS mean_tx, avg(ffm) AS mean_ffm, avg(um) AS mean_um,
    count(numero) AS n_fires, coalesce(sum(surface_m2), 0)::BIGINT AS burnt_m2
FROM (
    SELECT * FROM valid_readings
    UNION ALL BY NAME
    SELECT DISTINCT
        numero, surface_m2, alert_time::DATE AS obs_date,
        if(departement IN ('2A', '2B'), '20', departement) AS dep
    FROM timed_fires
    WHERE departement IS NOT NULL AND alert_time IS NOT NULL
)
GROUP BY ALL
