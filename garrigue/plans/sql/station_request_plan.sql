SELECT
    poste,
    2025 AS annee,
    '2025-01-01T00:00:00Z' AS period_start,
    '2025-06-05T23:59:59Z' AS period_end,
    dep || '/' || dep || '_' || replace(nom, ' ', '_') || '_2025.csv' AS file_name,
    count(*) OVER (PARTITION BY file_name) > 1 AS name_clash
FROM stations
WHERE poste_ouvert
