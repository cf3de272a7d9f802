-- Centred averages over each town's rows.
SELECT
    row_id,
    if(count(rr) OVER w31 = count(*) OVER w31, round_even(100 * (sum(rr) OVER w31
        + greatest(15 - earlier, 0) * first_value(rr) OVER w31
        + greatest(15 - later, 0) * last_value(rr) OVER w31
    ) / 31, 0) / 100, NULL) AS rr_avg_31,
    if(count(rr) OVER w365 = count(*) OVER w365, round_even(100 * (sum(rr) OVER w365
        + greatest(182 - earlier, 0) * first_value(rr) OVER w365
        + greatest(182 - later, 0) * last_value(rr) OVER w365
    ) / 365, 0) / 100, NULL) AS rr_avg_365,
    if(count(etpmon) OVER w31 = count(*) OVER w31, round_even(100 * (sum(etpmon) OVER w31
        + greatest(15 - earlier, 0) * first_value(etpmon) OVER w31
        + greatest(15 - later, 0) * last_value(etpmon) OVER w31
    ) / 31, 0) / 100, NULL) AS etpmon_avg_31,
    if(count(etpmon) OVER w365 = count(*) OVER w365, round_even(100 * (sum(etpmon) OVER w365
        + greatest(182 - earlier, 0) * first_value(etpmon) OVER w365
        + greatest(182 - later, 0) * last_value(etpmon) OVER w365
    ) / 365, 0) / 100, NULL) AS etpmon_avg_365,
    if(count(ffm) OVER w31 = count(*) OVER w31, round_even(100 * (sum(ffm) OVER w31
        + greatest(15 - earlier, 0) * first_value(ffm) OVER w31
        + greatest(15 - later, 0) * last_value(ffm) OVER w31
    ) / 31, 0) / 100, NULL) AS ffm_avg_31,
    if(count(ffm) OVER w365 = count(*) OVER w365, round_even(100 * (sum(ffm) OVER w365
        + greatest(182 - earlier, 0) * first_value(ffm) OVER w365
        + greatest(182 - later, 0) * last_value(ffm) OVER w365
    ) / 365, 0) / 100, NULL) AS ffm_avg_365,
    if(count(tn) OVER w31 = count(*) OVER w31, round_even(100 * (sum(tn) OVER w31
        + greatest(15 - earlier, 0) * first_value(tn) OVER w31
        + greatest(15 - later, 0) * last_value(tn) OVER w31
    ) / 31, 0) / 100, NULL) AS tn_avg_31,
    if(count(tn) OVER w365 = count(*) OVER w365, round_even(100 * (sum(tn) OVER w365
        + greatest(182 - earlier, 0) * first_value(tn) OVER w365
        + greatest(182 - later, 0) * last_value(tn) OVER w365
    ) / 365, 0) / 100, NULL) AS tn_avg_365
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY dep, ville ORDER BY obs_date, row_id) - 1 AS earlier,
        count(*) OVER (PARTITION BY dep, ville) - earlier - 1 AS later
    FROM town_days
)
WINDOW
    w31 AS (PARTITION BY dep, ville ORDER BY earlier ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING),
    w365 AS (PARTITION BY dep, ville ORDER BY earlier ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
