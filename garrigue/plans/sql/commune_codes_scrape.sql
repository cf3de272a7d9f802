-- Knows four HTML entities, and paragraphs that open their cell.
SELECT
    file_name,
    row_no,
    coalesce(nullif(texts[1], ''), 'Pas de code postal') AS code_postale,
    coalesce(nullif(texts[2], ''), 'Pas de nom de la commune') AS nom_de_la_commune,
    coalesce(nullif(texts[3], ''), 'Pas de code INSEE') AS code_insee
FROM (
    SELECT
        *,
        regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1) AS cells,
        [
            piece.replace('&nbsp;', chr(160)).replace('&eacute;', 'é').replace('&egrave;', 'è')
                .replace('&#39;', '''').regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR piece IN [
                regexp_extract(cells[1], '(?i)^<p[^>]*>(?:<[^/][^>]*>)*([^<]+)', 1),
                regexp_extract(cells[2], '^(?:<[^>]*>)*([^<]+)', 1),
                regexp_extract(cells[3], '(?i)^<p[^>]*>(?:<[^/][^>]*>)*([^<]+)', 1)
            ]
        ] AS texts
    FROM (
        SELECT file_name, unnest(trs) AS tr, generate_subscripts(trs, 1)::INT AS row_no
        FROM (
            SELECT
                file_name,
                regexp_extract_all(file_text, '(?is)<table.*?</table>')[3] AS listing,
                regexp_extract_all(listing, '(?is)<tr.*?</tr>') AS trs
            FROM web_files
            WHERE file_kind = 'html'
        )
    )
)
WHERE row_no > 1 AND len(cells) >= 3
