-- Every pair of burnt points within 5 km, each point paired with itself too.
SELECT
    a.point_no, b.point_no AS other_no, b.n_fires AS other_fires,
    2 * 6371.0088 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    )) AS km
FROM burnt_points a
JOIN burnt_points b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
WHERE km <= 5
