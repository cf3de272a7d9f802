SELECT
    *,
    sum(n_events / at_risk) OVER (ORDER BY duration) AS cum_hazard,
    exp(-cum_hazard) AS survival
FROM (
    SELECT
        duration,
        count(*) FILTER (has_event) AS n_events,
        count(*) FILTER (NOT has_event) AS n_censored,
        (sum(count(*)) OVER (ORDER BY duration DESC))::BIGINT AS at_risk
    FROM survival_targets
    GROUP BY duration
)
