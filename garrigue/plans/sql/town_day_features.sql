-- Town days with counter, fire totals, streaks and trailing mean.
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
    FROM town_days
    WINDOW so_far AS (PARTITION BY dep, ville ORDER BY obs_date, row_id)
)
