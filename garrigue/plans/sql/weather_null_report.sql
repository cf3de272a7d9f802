SELECT
    coalesce(name, '*') AS column_name,
    count(*) FILTER (missing) AS n_null,
    100 * n_null / nullif(count(*), 0) AS null_pct
FROM (SELECT COLUMNS(*) IS NULL FROM station_days) UNPIVOT (missing FOR name IN (COLUMNS(*)))
GROUP BY ROLLUP (name)
HAVING n_null > 0 OR name IS NULL
