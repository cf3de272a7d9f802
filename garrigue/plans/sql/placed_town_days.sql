-- The town days that can be placed, with their countdown over all rows.
SELECT
    d.* EXCLUDE (latitude, longitude), s.latitude, s.longitude, feux = 1 AS is_fire,
    countdown, fire_ahead
FROM town_days d
JOIN coordinates_supplement s USING (row_id)
JOIN days_to_next_fire USING (row_id)
