SELECT
    code_insee,
    nom_commune,
    ville AS official_name,
    CASE WHEN written = official THEN 'spaces'
        WHEN lower(written) = lower(official) THEN 'case'
        WHEN strip_accents(lower(written)) = strip_accents(lower(official)) THEN 'accents'
        ELSE 'other' END AS mismatch_kind,
    count(*) AS n_fires
FROM (
    SELECT *, trim(nom_commune, ' ') AS written, trim(ville, ' ') AS official
    FROM fires
    JOIN official_towns USING (code_insee)
    WHERE nom_commune != ville
)
GROUP BY ALL
