SELECT
    nom,
    replace(latitude, ',', '.')::DOUBLE AS latitude,
    replace(longitude, ',', '.')::DOUBLE AS longitude,
    CASE WHEN nom ILIKE '%centre%' THEN 'Centre d''incendie et de secours'
        WHEN nom ILIKE '%base%' THEN 'Base forestière'
        WHEN nom ILIKE '%sslia%' THEN 'SSLIA (aérodromes)'
        WHEN nom ILIKE '%citerne%' THEN 'Citerne'
        WHEN nom ILIKE '%borne%' THEN 'Borne incendie'
        ELSE 'Autre' END AS categorie,
    CASE categorie[:2] WHEN 'Ce' THEN '🚒' WHEN 'Ba' THEN '🌲'
        WHEN 'SS' THEN chr(9992) || chr(65039) WHEN 'Ci' THEN '💦' ELSE '❓' END AS symbol
FROM rescue_sites
WHERE regexp_full_match(COLUMNS('itude'), ' *[+-]?[0-9]+([.,][0-9]+)? *')
