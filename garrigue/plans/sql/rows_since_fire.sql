SELECT row_id, dep, ville, obs_date, counter, counter_log, counter_sq
FROM town_day_features
