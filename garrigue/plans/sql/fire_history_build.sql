SELECT
    numero, departement, code_insee, nom_commune, latitude, longitude, alert_time, surface_m2,
    nature, 1 AS feux
FROM timed_fires
LEFT JOIN town_coords ON ville = nom_commune AND latitude IS NOT NULL AND longitude IS NOT NULL
WHERE nom_commune IS NOT NULL
