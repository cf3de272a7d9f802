WITH locations AS (
    SELECT departement, nom_commune, latitude, longitude, count(*) AS n_fires
    FROM fire_history_build
    WHERE latitude IS NOT NULL AND departement IN (SELECT code FROM department_outlines)
    GROUP BY ALL
), edges AS (
    SELECT
        code, hash(rings) AS polygon, ring_no,
        ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (
        SELECT *, unnest(range(1, len(ring))) AS i
        FROM (
            SELECT *, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
            FROM (SELECT DISTINCT code, unnest(polygons) AS rings FROM department_outlines)
        )
    )
), by_ring AS (
    SELECT
        latitude, longitude, code, polygon, ring_no,
        count(*) FILTER (
            (y1 > latitude) != (y2 > latitude)
            AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)
        ) % 2 = 1 AS inside,
        bool_or(
            (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
            AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
        ) AS on_edge
    FROM (SELECT DISTINCT latitude, longitude FROM locations)
    JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
), covers AS (
    SELECT latitude, longitude, code
    FROM by_ring
    GROUP BY latitude, longitude, code, polygon
    HAVING min(ring_no) = 1 AND bool_and(on_edge OR inside = (ring_no = 1))
)
SELECT departement, nom_commune, latitude, longitude, n_fires, min(code) AS found_in
FROM locations
LEFT JOIN covers USING (latitude, longitude)
GROUP BY departement, nom_commune, latitude, longitude, n_fires
HAVING count(*) FILTER (code = departement) = 0
