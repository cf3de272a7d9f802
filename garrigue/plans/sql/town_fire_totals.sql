SELECT row_id, dep, ville, obs_date, annee, mois, fires_in_year, fires_in_month
FROM town_day_features
