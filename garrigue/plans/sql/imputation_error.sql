WITH known AS (
    SELECT * FROM town_days WHERE ville IS NOT NULL AND rr + tn + tx + ffm + um IS NOT NULL
), errors AS (
    SELECT
        a.dep, km, b.rr - a.rr AS rr, b.tn - a.tn AS tn, b.tx - a.tx AS tx, b.ffm - a.ffm AS ffm,
        b.um - a.um AS um
    FROM known a
    JOIN spot_distances USING (dep, latitude, longitude)
    JOIN known b ON b.dep = a.dep AND b.obs_date = a.obs_date AND b.ville != a.ville
        AND b.latitude = to_latitude AND b.longitude = to_longitude
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY km, b.ville, b.row_id) = 1
)
SELECT
    dep, measure_name, count(*) AS n_pairs, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss * miss)) AS root_mean_sq_error, avg(km) AS mean_km
FROM errors UNPIVOT (miss FOR measure_name IN (rr, tn, tx, ffm, um))
GROUP BY ALL
