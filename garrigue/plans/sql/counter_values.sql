-- The known values of the counter, its square and its logarithm.
SELECT *
FROM (SELECT COLUMNS('counter')::DOUBLE FROM rows_since_fire)
UNPIVOT (value FOR feature_name IN (counter, counter_sq, counter_log))
