WITH latest AS (
    SELECT poste, obs_date, rr, tx
    FROM valid_readings
    QUALIFY row_id = max(row_id) OVER (PARTITION BY poste, obs_date)
), normals AS (
    SELECT *, avg(rr) OVER same_month AS usual_rr, avg(tx) OVER same_month AS usual_tx
    FROM latest
    WINDOW same_month AS (PARTITION BY poste, month(obs_date))
)
SELECT
    poste, year(obs_date) AS annee,
    count(rr) AS rr_days, sum(rr) AS rain_mm, sum(usual_rr) FILTER (rr IS NOT NULL) AS normal_mm,
    100 * rain_mm / nullif(normal_mm, 0) AS pct_of_normal,
    count(tx) AS tx_days, avg(tx) AS mean_tx, avg(usual_tx) FILTER (tx IS NOT NULL) AS normal_tx
FROM normals
GROUP BY poste, annee
