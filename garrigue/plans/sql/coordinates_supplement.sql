SELECT
    row_id, dep, ville, obs_date,
    coalesce(s.latitude, d.latitude) AS latitude,
    coalesce(s.longitude, d.longitude) AS longitude,
    if(s.latitude IS NULL, 'own', 'supplement') AS coord_source
FROM town_days d
LEFT JOIN town_supplement s USING (dep, ville)
WHERE s.latitude IS NOT NULL OR d.latitude + d.longitude IS NOT NULL
