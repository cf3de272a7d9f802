-- Archive rows with a station id and a real date, typed.
SELECT
    row_id, dep,
    lpad(poste, 8, '0') AS poste,
    try_strptime(date_txt, '%Y%m%d')::DATE AS obs_date,
    try_cast(replace(regexp_extract(
        COLUMNS(* EXCLUDE (row_id, dep, poste, date_txt)),
        '^ *[+-]?[0-9]+([.,][0-9]+)? *$'
    ), ',', '.') AS DOUBLE) AS '\0'
FROM (
    SELECT
        row_id, dep, poste, date_txt,
        rr, drr, tn, htn, tx, htx, tm, tmnx, tnsol, tn50, tampli, tntxm, ffm, fxi, dxi, hxi,
        fxy, dxy, hxy, fxi3s, hxi3s, un, hun, ux, hux, dhumi40, dhumi80, tsvm, um, orag, brume,
        etpmon, etpgrille
    FROM station_days
)
WHERE regexp_full_match(poste, '[0-9]{7,8}')
    AND regexp_full_match(date_txt, '[0-9]{8}')
    AND try_strptime(date_txt, '%Y%m%d') IS NOT NULL
