SELECT
    departement, n_fires, dep_name, geometry_type, geometry_json,
    len(flatten(flatten(polygons)))::INT AS n_vertices
FROM department_counts
LEFT JOIN department_outlines ON code = departement
QUALIFY row_number() OVER (PARTITION BY departement ORDER BY file_name, feature_no) = 1
