-- Downloaded lines with a station id and a real date, typed.
SELECT
    file_id, line_no, fetched_at, dep,
    lpad(poste, 8, '0') AS poste,
    try_strptime(date_txt, '%Y%m%d')::DATE AS obs_date,
    try_cast(replace(regexp_extract(
        COLUMNS(* EXCLUDE (file_id, line_no, fetched_at, dep, poste, date_txt)),
        '^ *[+-]?[0-9]+([.,][0-9]+)? *$'
    ), ',', '.') AS DOUBLE) AS '\0'
FROM (SELECT c.*, fetched_at FROM weather_files_compile c JOIN weather_files USING (file_id))
WHERE regexp_full_match(poste, '[0-9]{7,8}')
    AND regexp_full_match(date_txt, '[0-9]{8}')
    AND try_strptime(date_txt, '%Y%m%d') IS NOT NULL
