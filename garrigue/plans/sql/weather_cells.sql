-- Every measure cell of the archive, with its value if it is a plain decimal.
SELECT
    *,
    try_cast(
        replace(regexp_extract(cell, '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.') AS DOUBLE
    ) + 0 AS value
FROM (
    SELECT
        dep,
        rr, drr, tn, htn, tx, htx, tm, tmnx, tnsol, tn50, tampli, tntxm, ffm, fxi, dxi, hxi,
        fxy, dxy, hxy, fxi3s, hxi3s, un, hun, ux, hux, dhumi40, dhumi80, tsvm, um, orag, brume,
        etpmon, etpgrille
    FROM station_days
) UNPIVOT INCLUDE NULLS (cell FOR measure_name IN (COLUMNS(* EXCLUDE (dep))))
