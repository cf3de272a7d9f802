SELECT r.*, left(poste, 5) AS code_insee, code_postal, ville
FROM valid_readings r
LEFT JOIN official_towns t ON t.code_insee = left(poste, 5)
WHERE dep != '20'
