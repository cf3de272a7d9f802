SELECT ville, count(*) FILTER (NOT fresh) AS register_rows, count(*) FILTER (fresh) AS export_rows
FROM (
    SELECT trim(nom_commune, ' ') AS ville, false AS fresh FROM fires
    UNION ALL
    SELECT trim(nom_commune, ' '), true FROM fire_exports_ingest
)
ANTI JOIN town_coords USING (ville)
WHERE ville != ''
GROUP BY ville
