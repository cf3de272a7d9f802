SELECT * EXCLUDE (fetched_at, line_no), count(*) OVER (PARTITION BY poste, obs_date) AS n_versions
FROM downloaded_readings
QUALIFY row_number() OVER (
    PARTITION BY poste, obs_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC
) = 1
