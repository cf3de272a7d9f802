WITH distinct_fires AS (
    SELECT DISTINCT
        numero, annee, nom_commune, surface_m2 / 1e4 AS ha, nullif(trim(nature, ' '), '') AS cause,
        if(length(departement) = 1, '0' || departement, departement) AS departement
    FROM fires
    WHERE departement IS NOT NULL
), largest AS (
    SELECT departement, annee, numero AS largest_numero, nom_commune AS largest_town, ha AS largest_ha
    FROM distinct_fires
    WHERE ha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY departement, annee ORDER BY ha DESC, numero) = 1
), years AS (
    SELECT
        departement, annee, count(*) AS n_fires, coalesce(sum(ha), 0) AS burnt_ha,
        count(*) FILTER (ha < 1) AS n_small, coalesce(sum(ha) FILTER (ha < 1), 0) AS small_ha,
        count(*) FILTER (ha > 10) AS n_large, coalesce(sum(ha) FILTER (ha > 10), 0) AS large_ha,
        avg((lower(cause) != 'naturelle')::int) AS human_share
    FROM distinct_fires
    GROUP BY ALL
)
SELECT *, largest_ha / nullif(burnt_ha, 0) AS largest_share
FROM years LEFT JOIN largest USING (departement, annee)
