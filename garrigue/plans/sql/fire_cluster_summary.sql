SELECT
    cluster_no, count(*) AS n_points, count(*) FILTER (point_role = 'core') AS n_core,
    sum(n_fires)::BIGINT AS n_fires, centre_latitude, centre_longitude,
    round(max(2 * 6371.0088 * asin(sqrt(
        sin(radians(latitude - centre_latitude) / 2) ^ 2
        + cos(radians(centre_latitude)) * cos(radians(latitude))
        * sin(radians(longitude - centre_longitude) / 2) ^ 2
    ))), 3) AS radius_km,
    first(ville ORDER BY n_fires DESC, ville) AS top_ville
FROM (
    SELECT
        *,
        sum(latitude * n_fires) OVER spot / sum(n_fires) OVER spot AS centre_latitude,
        sum(longitude * n_fires) OVER spot / sum(n_fires) OVER spot AS centre_longitude
    FROM fire_clusters
    WHERE cluster_no >= 0
    WINDOW spot AS (PARTITION BY cluster_no)
)
GROUP BY cluster_no, centre_latitude, centre_longitude
