WITH complete AS (
    SELECT * FROM placed_town_days WHERE rr + tn + tx + ffm + um IS NOT NULL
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
    SELECT * FROM placed_town_days ANTI JOIN complete USING (row_id)
), gifts AS (
    SELECT g.row_id, c AS donor
    FROM gaps g
    JOIN ranked r USING (dep, latitude, longitude)
    JOIN complete c ON c.dep = g.dep AND c.ville = r.ville AND c.obs_date = g.obs_date
    QUALIFY row_number() OVER (PARTITION BY g.row_id ORDER BY rank_no, c.row_id) = 1
), filled AS (
    SELECT d.* REPLACE (
        coalesce(rr, donor.rr) AS rr, coalesce(tn, donor.tn) AS tn,
        coalesce(tx, donor.tx) AS tx, coalesce(ffm, donor.ffm) AS ffm,
        coalesce(um, donor.um) AS um
    )
    FROM placed_town_days d
    LEFT JOIN gifts USING (row_id)
), derived AS (
    SELECT
        * EXCLUDE (fires_so_far, all_fires, wet_so_far, mild_so_far),
        if(ville IS NOT NULL AND fires_so_far BETWEEN 1 AND all_fires - 1, row_number() OVER (
            PARTITION BY dep, ville, fires_so_far ORDER BY obs_date, row_id
        ) - 1, NULL)::INT AS counter,
        ln(1 + counter) AS counter_log,
        counter::BIGINT * counter AS counter_sq,
        year(obs_date)::INT AS annee,
        month(obs_date)::INT AS mois,
        (sum(feux) FILTER (ville IS NOT NULL) OVER (PARTITION BY dep, ville, annee))::BIGINT
            AS fires_in_year,
        (sum(feux) FILTER (ville IS NOT NULL) OVER (PARTITION BY dep, ville, annee, mois))::BIGINT
            AS fires_in_month,
        if(ville IS NULL OR rr IS NULL, NULL, count(*) FILTER (rr = 0) OVER (
            PARTITION BY dep, ville, wet_so_far ORDER BY obs_date, row_id
        ))::INT AS dry_days,
        if(ville IS NULL OR tx IS NULL, NULL, count(*) FILTER (tx > 30) OVER (
            PARTITION BY dep, ville, mild_so_far ORDER BY obs_date, row_id
        ))::INT AS hot_days,
        avg(etpgrille) FILTER (ville IS NOT NULL) OVER (
            PARTITION BY dep, ville ORDER BY obs_date, row_id ROWS 6 PRECEDING
        ) AS etp_7
    FROM (
        SELECT
            *,
            count(*) FILTER (feux = 1) OVER so_far AS fires_so_far,
            count(*) FILTER (feux = 1) OVER (PARTITION BY dep, ville) AS all_fires,
            count(*) FILTER (rr != 0) OVER so_far AS wet_so_far,
            count(*) FILTER (tx <= 30) OVER so_far AS mild_so_far
        FROM filled
        WINDOW so_far AS (PARTITION BY dep, ville ORDER BY obs_date, row_id)
    )
)
SELECT
    row_id, dep, ville, obs_date, feux, is_fire, latitude, longitude, rr, tn, tx, ffm, um,
    countdown, fire_ahead, counter, counter_log, counter_sq, annee, mois, fires_in_year,
    fires_in_month, dry_days, hot_days, etp_7
FROM derived
