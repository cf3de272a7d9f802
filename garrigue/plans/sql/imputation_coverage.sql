SELECT
    dep, measure_name, count(*) AS n_rows, count(*) - count(value) AS missing_before,
    count(*) FILTER (value IS NULL AND donor_row_id IS NULL) AS missing_after
FROM (SELECT d.*, donor_row_id FROM town_days d JOIN impute_weather_any_distance USING (row_id))
UNPIVOT INCLUDE NULLS (value FOR measure_name IN (rr, tn, tx, ffm, um))
GROUP BY dep, measure_name
