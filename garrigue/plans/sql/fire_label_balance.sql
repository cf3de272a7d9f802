SELECT
    d.dep, year(d.obs_date)::INT AS annee, count(*) AS n_rows, sum(feux)::BIGINT AS fire_rows,
    count(countdown) AS fire_ahead_rows, fire_rows / n_rows AS fire_share,
    fire_ahead_rows / n_rows AS fire_ahead_share
FROM town_days d
JOIN days_to_next_fire USING (row_id)
GROUP BY 1, 2
