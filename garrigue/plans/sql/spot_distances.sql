-- Distances between the positions of a department: the straight line between two points of the
-- ellipsoid, bent into an arc. Over 100 km, that is within a centimetre of the geodesic.
WITH spots AS (
    SELECT DISTINCT
        dep, latitude, longitude,
        6378.137 / sqrt(1 - 0.00669437999014 * sin(radians(latitude)) ^ 2) AS normal,
        [
            normal * cos(radians(latitude)) * cos(radians(longitude)),
            normal * cos(radians(latitude)) * sin(radians(longitude)),
            normal * sin(radians(latitude)) * (1 - 0.00669437999014)
        ] AS xyz
    FROM (SELECT * FROM town_days UNION ALL BY NAME SELECT * FROM town_supplement)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT
    dep, a.latitude, a.longitude, b.latitude AS to_latitude, b.longitude AS to_longitude,
    2 * 6378.137 * asin(list_distance(a.xyz, b.xyz) / 2 / 6378.137) AS km
FROM spots a
JOIN spots b USING (dep)
