WITH RECURSIVE cores AS (
    SELECT point_no FROM neighbouring_points GROUP BY point_no HAVING sum(other_fires) >= 20
), to_core AS MATERIALIZED (
    SELECT point_no, other_no FROM neighbouring_points WHERE other_no IN (FROM cores)
), chains (point_no, reached) AS (
    SELECT point_no, point_no FROM cores
    UNION
    SELECT chains.point_no, other_no FROM chains JOIN to_core ON to_core.point_no = reached
), numbered AS (
    SELECT point_no AS other_no, dense_rank() OVER (ORDER BY min(reached)) - 1 AS number
    FROM chains
    GROUP BY point_no
)
SELECT
    ville, latitude, longitude, n_fires,
    CASE WHEN bool_or(other_no = point_no) THEN 'core' WHEN count(other_no) > 0 THEN 'border'
        ELSE 'noise' END AS point_role,
    coalesce(min(number), -1)::INT AS cluster_no
FROM burnt_points
LEFT JOIN to_core USING (point_no)
LEFT JOIN numbered USING (other_no)
GROUP BY ALL
