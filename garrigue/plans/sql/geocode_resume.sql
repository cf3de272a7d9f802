WITH answers AS (
    SELECT
        ville,
        json_extract(try_cast(reply_text AS JSON), '$.features[0].geometry.coordinates') AS pair,
        (pair ->> 1)::DOUBLE AS lat,
        (pair ->> 0)::DOUBLE AS lon,
        lat + lon IS NOT NULL AS found
    FROM geocoder_replies
    QUALIFY row_number() OVER (PARTITION BY ville ORDER BY reply_id) = 1
)
SELECT *, 'kept' AS outcome FROM town_coords
UNION ALL
SELECT
    ville, if(found, lat, NULL), if(found, lon, NULL),
    CASE WHEN found THEN 'found' WHEN NOT found THEN 'failed' ELSE 'pending' END
FROM (SELECT trim(nom_commune, ' ') AS ville FROM fires EXCEPT SELECT ville FROM town_coords)
LEFT JOIN answers USING (ville)
WHERE ville != ''
