SELECT
    dep,
    measure_name,
    count(*) - count(cell) AS n_null,
    count(*) FILTER (trim(cell, ' ') = '') AS n_blank,
    count(value) AS n_valid,
    count(cell) - n_blank - n_valid AS n_malformed,
    count(value) FILTER (contains(cell, ',')) AS n_comma,
    min(cell) FILTER (value IS NULL AND trim(cell, ' ') != '') AS bad_example
FROM weather_cells
GROUP BY dep, measure_name
