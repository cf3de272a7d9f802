WITH complete AS (
    SELECT * FROM town_days WHERE list_count([
        rr, drr, tn, htn, tx, htx, tm, tmnx, tnsol, tn50, tampli, tntxm, ffm, fxi, dxi, hxi,
        fxy, dxy, hxy, fxi3s, hxi3s, un, hun, ux, hux, dhumi40, dhumi80, tsvm, um, orag, brume,
        etpmon, etpgrille
    ]) = 33
), ranked AS (
    SELECT
        d.*, p.ville,
        row_number() OVER (
            PARTITION BY d.dep, d.latitude, d.longitude ORDER BY km, p.ville
        ) AS rank_no
    FROM spot_distances d
    JOIN (SELECT DISTINCT dep, ville, latitude, longitude FROM complete WHERE ville IS NOT NULL) p
        ON p.dep = d.dep AND p.latitude = to_latitude AND p.longitude = to_longitude
), gaps AS (
    SELECT * FROM town_days ANTI JOIN complete USING (row_id)
)
SELECT row_id, r.ville AS ville_proche, km AS distance_km
FROM gaps
LEFT JOIN (SELECT * FROM ranked WHERE rank_no = 1) r USING (dep, latitude, longitude)
