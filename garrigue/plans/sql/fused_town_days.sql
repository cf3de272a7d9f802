-- One placed row per town and day of both fusions, with its countdown over all rows.
SELECT
    d.*,
    row_number() OVER (ORDER BY dep, ville, obs_date) AS row_id,
    (countdown IS NOT NULL)::INT AS fire_ahead,
    coalesce(s.latitude, c.latitude) AS latitude,
    coalesce(s.longitude, c.longitude) AS longitude
FROM (
    SELECT
        dep, ville, obs_date, max(feux) AS feux,
        any_value(COLUMNS('^(rr|tn|tx|ffm|um|etpgrille)$') ORDER BY row_id),
        (min(if(max(feux) = 1, obs_date, NULL)) OVER (
            PARTITION BY dep, ville ORDER BY obs_date DESC
        ) - obs_date)::INT AS countdown
    FROM (
        SELECT * FROM fire_weather_fusion_mainland WHERE ville IS NOT NULL AND dep != '20'
        UNION ALL BY NAME
        SELECT *, '20' AS dep FROM fire_weather_fusion_island
    )
    GROUP BY dep, ville, obs_date
) d
LEFT JOIN town_supplement s USING (dep, ville)
LEFT JOIN (
    SELECT * FROM town_coords WHERE latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ville ORDER BY latitude, longitude) = 1
) c USING (ville)
WHERE s.latitude IS NOT NULL OR c.latitude IS NOT NULL
