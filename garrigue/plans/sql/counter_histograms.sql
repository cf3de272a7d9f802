WITH bins AS (
    SELECT
        feature_name,
        bin_no::INT AS bin_no,
        low + (high - low) * bin_no / 50 AS bin_low,
        low + (high - low) * (bin_no + 1) / 50 AS bin_high
    FROM (
        SELECT
            feature_name,
            min(value) - (min(value) = max(value))::INT / 2 AS low,
            max(value) + (min(value) = max(value))::INT / 2 AS high,
            unnest(range(50)) AS bin_no
        FROM counter_values
        GROUP BY feature_name
    )
)
SELECT bins.*, count(value) AS n_values
FROM bins
LEFT JOIN counter_values v
    ON v.feature_name = bins.feature_name AND value >= bin_low AND (value < bin_high OR bin_no = 49)
GROUP BY ALL
