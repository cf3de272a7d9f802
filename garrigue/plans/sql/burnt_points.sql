-- Fires per distinct name and position, numbered in that order.
SELECT
    ville, latitude, longitude, count(*) AS n_fires,
    row_number() OVER (ORDER BY ville, latitude, longitude) AS point_no
FROM fires
JOIN town_coords ON ville = nom_commune AND latitude + longitude IS NOT NULL
GROUP BY ville, latitude, longitude
