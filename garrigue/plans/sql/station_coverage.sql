SELECT
    dep, year(obs_date)::INT AS annee, sum(n)::BIGINT AS n_readings,
    count(DISTINCT poste) AS n_stations, count(DISTINCT left(poste, 5)) AS n_communes,
    count(*) AS n_station_days, count(*) FILTER (n > 1) AS n_repeated,
    min(obs_date) AS first_day, max(obs_date) AS last_day
FROM (SELECT dep, poste, obs_date, count(*) AS n FROM valid_readings GROUP BY ALL)
GROUP BY ALL
