SELECT ville, latitude, longitude, unnest(generate_series(1, n_fires)) AS copy_no, n_fires
FROM burnt_points
