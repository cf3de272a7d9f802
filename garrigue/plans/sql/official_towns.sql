-- Communes with their names in title case.
SELECT
    code_insee,
    code_postal,
    array_to_string([
        upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(commune, '\pL+|\PL')
    ], '') AS ville
FROM communes
