WITH times AS (
    SELECT year(alert_time) AS annee, month(alert_time) AS mois, numero
    FROM timed_fires
    WHERE nom_commune IS NOT NULL AND alert_time IS NOT NULL
)
SELECT
    annee::INT AS annee, mois::INT AS mois, strftime(make_date(annee, mois, 1), '%b') AS month_name,
    count(numero) AS n_fires, year_total
FROM (SELECT annee, count(*) AS year_total, unnest(range(1, 13)) AS mois FROM times GROUP BY annee)
LEFT JOIN times USING (annee, mois)
GROUP BY ALL
