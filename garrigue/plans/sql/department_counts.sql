-- Fires with a town, per department.
SELECT departement, count(*) AS n_fires
FROM timed_fires
WHERE nom_commune IS NOT NULL AND departement IS NOT NULL
GROUP BY departement
