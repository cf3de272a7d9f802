SELECT
    r.* EXCLUDE (dep),
    left(poste, 5) AS code_insee,
    code_postale AS code_postal,
    nom_de_la_commune AS ville
FROM valid_readings r
LEFT JOIN commune_codes_scrape t ON t.code_insee = left(poste, 5)
WHERE dep = '20'
