SELECT 'register' AS stage_name, count(*) AS n_rows, count(DISTINCT numero) AS n_fires FROM fires
UNION ALL
SELECT 'named', count(*), count(DISTINCT numero)
FROM fires WHERE nom_commune IS NOT NULL
UNION ALL
SELECT 'history', count(*), count(DISTINCT numero)
FROM fire_history_build
UNION ALL
SELECT 'placed', count(*), count(DISTINCT numero)
FROM fire_history_build WHERE latitude IS NOT NULL
UNION ALL
SELECT 'dated', count(*), count(DISTINCT numero)
FROM fire_history_build WHERE alert_time IS NOT NULL
UNION ALL
SELECT 'fused', count(*), count(DISTINCT numero)
FROM fire_weather_fusion_mainland WHERE feux = 1
UNION ALL
SELECT 'with_weather', count(*), count(DISTINCT numero)
FROM fire_weather_fusion_mainland WHERE feux = 1 AND row_id IS NOT NULL
