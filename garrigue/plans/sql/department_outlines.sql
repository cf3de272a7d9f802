-- The features of the GeoJSON files, each with a list of polygons.
SELECT
    file_name,
    feature_no,
    feature ->> '$.properties.code' AS code,
    feature ->> '$.properties.nom' AS dep_name,
    feature ->> '$.geometry.type' AS geometry_type,
    feature ->> '$.geometry' AS geometry_json,
    format(
        if(geometry_type = 'Polygon', '[{}]', '{}'), feature ->> '$.geometry.coordinates'
    )::DOUBLE[][][][] AS polygons
FROM (
    SELECT file_name, unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
    FROM (
        SELECT file_name, json_extract(file_text, '$.features[*]') AS features
        FROM web_files
        WHERE file_kind = 'geojson'
    )
)
