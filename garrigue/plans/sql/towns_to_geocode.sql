SELECT dep, ville, count(*) - count(latitude) AS rows_missing, count(*) AS n_rows
FROM town_days
WHERE ville IS NOT NULL
GROUP BY dep, ville
HAVING rows_missing > 0
