-- For each duration and score, the events then and the rows that outlast them.
WITH scored AS (
    SELECT *
    FROM (
        SELECT has_event, duration, tx, ffm, etpmon
        FROM survival_targets
        JOIN town_days USING (row_id)
    ) UNPIVOT (score FOR score_name IN (tx, ffm, etpmon))
), grid AS (
    SELECT
        score_name,
        score,
        duration,
        count(*) FILTER (has_event) AS events,
        sum(count(has_event)) OVER (PARTITION BY score_name, score ORDER BY duration DESC) - events
            AS outlasting
    FROM (SELECT DISTINCT score_name, score FROM scored)
    JOIN (SELECT DISTINCT score_name, duration FROM scored) USING (score_name)
    LEFT JOIN scored USING (score_name, score, duration)
    GROUP BY score_name, score, duration
)
SELECT
    score_name,
    sum(events * any_score)::BIGINT AS n_comparable,
    sum(events * (no_higher - outlasting))::BIGINT AS n_concordant,
    sum(events * outlasting)::BIGINT AS n_tied,
    (n_concordant + n_tied / 2) / nullif(n_comparable, 0) AS c_index
FROM (
    SELECT
        *,
        sum(outlasting) OVER (PARTITION BY score_name, duration) AS any_score,
        sum(outlasting) OVER (PARTITION BY score_name, duration ORDER BY score) AS no_higher
    FROM grid
)
GROUP BY score_name
