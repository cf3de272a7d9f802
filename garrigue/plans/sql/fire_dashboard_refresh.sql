SELECT
    chart, bucket, count(*) AS n_fires,
    n_fires / sum(count(*)) OVER (PARTITION BY chart) AS fire_share
FROM (
    SELECT
        strftime(alert_time, '%Y') AS year, strftime(alert_time, '%Y-%m') AS month,
        nature AS cause, departement AS department
    FROM fire_history_build
) UNPIVOT (bucket FOR chart IN ("year", "month", cause, department))
GROUP BY chart, bucket
