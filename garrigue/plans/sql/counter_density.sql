SELECT
    feature_name,
    point_no::INT AS point_no,
    low + (high - low) * point_no / 199 AS grid_value,
    avg(exp(-0.5 * ((low + (high - low) * point_no / 199 - value) / width) ^ 2) / width)
        / sqrt(2 * pi()) AS density
FROM (
    SELECT
        feature_name, min(value) AS low, max(value) AS high, unnest(range(200)) AS point_no,
        stddev_samp(value) * pow(count(*), -0.2) AS width
    FROM counter_values
    GROUP BY feature_name
    HAVING low < high
)
JOIN counter_values USING (feature_name)
GROUP BY ALL
