SELECT
    *,
    (row_number() OVER (ORDER BY n_fires DESC, area_code))::INT AS rank_no,
    format('{:,}', n_fires) AS count_label
FROM (
    SELECT
        if(departement IN ('2A', '2B'), '2A/2B', departement) AS area_code,
        sum(n_fires)::BIGINT AS n_fires
    FROM department_counts
    GROUP BY area_code
)
QUALIFY rank_no <= 10
