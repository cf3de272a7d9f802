SELECT
    nature, count(*) AS n_fires, 100 * n_fires / sum(count(*)) OVER () AS pct,
    (row_number() OVER (ORDER BY count(*) DESC, nature))::INT AS rank_no
FROM fires
WHERE nom_commune IS NOT NULL AND nature IS NOT NULL
GROUP BY nature
