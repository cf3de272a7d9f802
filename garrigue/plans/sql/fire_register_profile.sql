SELECT
    column_name,
    coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_values,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    count(value) AS n_distinct,
    any_value(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (
    SELECT column_name, value, count(*) AS n
    FROM fires UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        departement, code_insee, nom_commune, date_alerte, nature, commentaire
    ))
    GROUP BY ALL
)
GROUP BY column_name
