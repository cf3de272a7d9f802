SELECT row_id, dep, ville, obs_date, etp_7
FROM town_day_features
