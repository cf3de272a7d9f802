SELECT row_id, dep, ville, obs_date, dry_days, hot_days
FROM town_day_features
