SELECT
    *,
    fire_rows / n_rows AS fire_rate,
    fire_rate / nullif(sum(fire_rows) OVER whole / sum(n_rows) OVER whole, 0) AS lift
FROM (
    SELECT
        dep,
        list_max([band FOR band IN [0, 1, 7, 30] IF band <= dry_days]) AS dry_band,
        hot_days > 0 AS is_hot,
        count(*) AS n_rows,
        count(*) FILTER (feux = 1) AS fire_rows
    FROM town_day_features
    WHERE dry_days IS NOT NULL AND hot_days IS NOT NULL
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY dep)
