SELECT
    export_id,
    line_no::INT AS line_no,
    try_cast(regexp_extract(cell['Numéro'], '^[0-9]+$') AS BIGINT) AS numero,
    try_cast(regexp_extract(cell['Année'], '^[0-9]+$') AS INT) AS annee,
    cell['Département'] AS departement,
    cell['Code INSEE'] AS code_insee,
    cell['Nom de la commune'] AS nom_commune,
    cell['Date de première alerte'] AS date_alerte,
    try_cast(regexp_extract(cell['Surface (m2)'], '^[0-9]+$') AS BIGINT) AS surface_m2,
    cell['Nature'] AS nature,
    cell['Commentaire'] AS commentaire
FROM (
    SELECT
        l.*,
        map(h.fields, [nullif(field, '') FOR field IN list_resize(l.fields, len(h.fields))]) AS cell
    FROM export_file_lines l
    JOIN export_file_lines h ON h.export_id = l.export_id AND h.line_no = h.skip_lines + 1
    WHERE l.line_no > h.line_no AND l.line != '' AND len(l.fields) <= len(h.fields)
)
