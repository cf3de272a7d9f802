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
), gifts AS (
    SELECT g.row_id, c AS donor
    FROM gaps g
    JOIN ranked r USING (dep, latitude, longitude)
    JOIN complete c ON c.dep = g.dep AND c.ville = r.ville AND c.obs_date = g.obs_date
    WHERE rank_no <= 5
    QUALIFY row_number() OVER (PARTITION BY g.row_id ORDER BY rank_no, c.row_id) = 1
)
SELECT
    row_id, donor.row_id AS donor_row_id,
    coalesce(rr, donor.rr) AS rr, coalesce(drr, donor.drr) AS drr, coalesce(tn, donor.tn) AS tn,
    coalesce(htn, donor.htn) AS htn, coalesce(tx, donor.tx) AS tx,
    coalesce(htx, donor.htx) AS htx, coalesce(tm, donor.tm) AS tm,
    coalesce(tmnx, donor.tmnx) AS tmnx, coalesce(tnsol, donor.tnsol) AS tnsol,
    coalesce(tn50, donor.tn50) AS tn50, coalesce(tampli, donor.tampli) AS tampli,
    coalesce(tntxm, donor.tntxm) AS tntxm, coalesce(ffm, donor.ffm) AS ffm,
    coalesce(fxi, donor.fxi) AS fxi, coalesce(dxi, donor.dxi) AS dxi,
    coalesce(hxi, donor.hxi) AS hxi, coalesce(fxy, donor.fxy) AS fxy,
    coalesce(dxy, donor.dxy) AS dxy, coalesce(hxy, donor.hxy) AS hxy,
    coalesce(fxi3s, donor.fxi3s) AS fxi3s, coalesce(hxi3s, donor.hxi3s) AS hxi3s,
    coalesce(un, donor.un) AS un, coalesce(hun, donor.hun) AS hun, coalesce(ux, donor.ux) AS ux,
    coalesce(hux, donor.hux) AS hux, coalesce(dhumi40, donor.dhumi40) AS dhumi40,
    coalesce(dhumi80, donor.dhumi80) AS dhumi80, coalesce(tsvm, donor.tsvm) AS tsvm,
    coalesce(um, donor.um) AS um, coalesce(orag, donor.orag) AS orag,
    coalesce(brume, donor.brume) AS brume, coalesce(etpmon, donor.etpmon) AS etpmon,
    coalesce(etpgrille, donor.etpgrille) AS etpgrille
FROM town_days
LEFT JOIN gifts USING (row_id)
