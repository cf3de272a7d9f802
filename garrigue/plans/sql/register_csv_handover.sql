SELECT
    numero, annee, surface_m2,
    nullif(COLUMNS(* EXCLUDE (numero, annee, surface_m2)), '') AS '\0'
FROM fires
