SELECT *, (numero IS NOT NULL)::INT AS feux
FROM (
    SELECT
        ville,
        obs_date,
        any_value(
            COLUMNS(* EXCLUDE (row_id, poste, obs_date, code_insee, code_postal, ville))
            ORDER BY row_id
        )
    FROM weather_clean_island
    JOIN weather_moving_averages USING (row_id, poste, obs_date)
    WHERE ville IS NOT NULL
    GROUP BY ville, obs_date
)
FULL JOIN (
    SELECT
        nom_commune AS ville,
        alert_time::DATE AS obs_date,
        any_value(COLUMNS('numero|nature|latitude|longitude') ORDER BY numero, latitude, longitude),
        any_value(code_postal ORDER BY numero) AS fire_postal
    FROM fire_history_build
    LEFT JOIN communes USING (code_insee)
    WHERE alert_time IS NOT NULL AND departement IN ('2A', '2B')
    GROUP BY ville, obs_date
) USING (ville, obs_date)
