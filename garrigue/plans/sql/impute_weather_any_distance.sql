WITH complete AS (
    SELECT * FROM town_days WHERE rr + tn + tx + ffm + um IS NOT NULL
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
    QUALIFY row_number() OVER (PARTITION BY g.row_id ORDER BY rank_no, c.row_id) = 1
)
SELECT
    row_id, donor.row_id AS donor_row_id,
    coalesce(rr, donor.rr) AS rr, coalesce(tn, donor.tn) AS tn, coalesce(tx, donor.tx) AS tx,
    coalesce(ffm, donor.ffm) AS ffm, coalesce(um, donor.um) AS um
FROM town_days
LEFT JOIN gifts USING (row_id)
