SELECT
    ville, latitude, longitude, n_fires, count(*) - 1 AS n_neighbours,
    sum(other_fires)::BIGINT AS fires_nearby, min(km) FILTER (other_no != point_no) AS nearest_km
FROM burnt_points
JOIN neighbouring_points USING (point_no)
GROUP BY ALL
