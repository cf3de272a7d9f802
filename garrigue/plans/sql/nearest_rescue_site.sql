SELECT
    ville, p.latitude, p.longitude, categorie, n_fires, nom AS site_nom,
    2 * 6371.0088 * asin(sqrt(
        sin(radians(s.latitude - p.latitude) / 2) ^ 2
        + cos(radians(p.latitude)) * cos(radians(s.latitude))
        * sin(radians(s.longitude - p.longitude) / 2) ^ 2
    )) AS distance_km
FROM burnt_points p
JOIN rescue_sites_classify s ON abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY point_no, categorie ORDER BY distance_km, nom) = 1
