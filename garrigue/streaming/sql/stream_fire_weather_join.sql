SELECT DISTINCT numero, row_id, poste, obs_date, rr, tn, tx, ffm, um
FROM timed_fires
JOIN valid_readings
    ON obs_date = alert_time::DATE AND left(poste, 5) = regexp_replace(code_insee, '^2[AB]', '20')
