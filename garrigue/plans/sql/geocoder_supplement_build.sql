SELECT
    reply_id, feature_no, dep, code_insee, latitude, longitude,
    array_to_string([
        upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(name, '\pL+|\PL')
    ], '') AS ville,
    array_to_string([
        upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(municipality, '\pL+|\PL')
    ], '') AS municipality
FROM (
    SELECT
        *,
        hit ->> '$.properties.id' AS code_insee,
        hit ->> '$.properties.name' AS name,
        hit ->> '$.properties.municipality' AS municipality,
        (hit ->> '$.geometry.coordinates[1]')::DOUBLE AS latitude,
        (hit ->> '$.geometry.coordinates[0]')::DOUBLE AS longitude
    FROM (
        SELECT reply_id, dep, unnest(hits) AS hit, generate_subscripts(hits, 1)::INT AS feature_no
        FROM (
            SELECT *, json_extract(try_cast(reply_text AS JSON), '$.features[*]') AS hits
            FROM geocoder_replies
        )
    )
)
WHERE length(code_insee) <= 5
    AND if(dep = '20', left(code_insee, 2) IN ('2A', '2B'), starts_with(code_insee, dep))
