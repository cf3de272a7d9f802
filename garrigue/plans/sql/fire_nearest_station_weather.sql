SELECT
    numero, fire_date, poste, rr, tn, tx, ffm, um,
    2 * 6371.0088 * asin(sqrt(
        sin(radians(s.latitude - f.latitude) / 2) ^ 2
        + cos(radians(f.latitude)) * cos(radians(s.latitude))
        * sin(radians(s.longitude - f.longitude) / 2) ^ 2
    )) AS distance_km
FROM (
    SELECT numero, alert_time::DATE AS fire_date, latitude, longitude
    FROM fire_history_build
    WHERE alert_time IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numero ORDER BY latitude, longitude) = 1
) f
LEFT JOIN (
    SELECT * FROM valid_readings JOIN stations USING (poste) WHERE latitude + longitude IS NOT NULL
) s ON obs_date = fire_date
QUALIFY row_number() OVER (PARTITION BY numero ORDER BY distance_km, poste, row_id DESC) = 1
