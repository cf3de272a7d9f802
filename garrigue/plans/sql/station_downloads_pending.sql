SELECT
    poste, annee, file_name,
    if(count(file_id) = 0, 'never_fetched', 'unusable') AS reason,
    count(file_id) AS n_attempts,
    last(file_id ORDER BY fetched_at, file_id) AS last_file_id
FROM station_request_plan
LEFT JOIN weather_files USING (file_name)
GROUP BY poste, annee, file_name
HAVING last_file_id IS NULL OR last_file_id NOT IN (SELECT file_id FROM weather_files_compile)
