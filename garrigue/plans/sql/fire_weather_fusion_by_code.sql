SELECT *, (numero IS NOT NULL)::INT AS feux
FROM (
    SELECT * EXCLUDE (annee, mois, jour), try(make_date(annee, mois, jour)) AS obs_date
    FROM commune_weather
    WHERE obs_date IS NOT NULL
)
FULL JOIN (
    SELECT code_insee, alert_time::DATE AS obs_date, numero, nom_commune, latitude, longitude
    FROM fire_history_build
    WHERE alert_time IS NOT NULL AND departement IN ('2A', '2B')
) USING (code_insee, obs_date)
