SELECT
    dep,
    horizon,
    count(*) FILTER (observed_days >= horizon) AS at_risk,
    sum(has_event::INT / lasting) FILTER (observed_days <= horizon) AS cum_hazard,
    exp(-cum_hazard) AS survival,
    1 - survival AS fire_probability
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY dep ORDER BY observed_days DESC) AS lasting,
        unnest([7, 30, 60, 90, 180]) AS horizon
    FROM survival_targets
)
GROUP BY dep, horizon
