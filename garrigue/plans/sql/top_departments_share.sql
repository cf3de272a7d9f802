SELECT *, n_fires / sum(n_fires) OVER () AS share_top
FROM (
    SELECT
        *,
        (row_number() OVER (ORDER BY n_fires DESC, departement))::INT AS rank_no,
        n_fires / sum(n_fires) OVER () AS share_total
    FROM department_counts
)
WHERE rank_no <= 10
