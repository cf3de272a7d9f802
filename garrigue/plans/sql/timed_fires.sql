-- The register with padded departments and parsed alert times.
SELECT
    * REPLACE (if(length(departement) = 1, '0' || departement, departement) AS departement),
    if(
        regexp_full_match(date_alerte, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d/\d\d/\d{4} \d\d:\d\d'),
        try_strptime(date_alerte, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M']),
        NULL
    ) AS alert_time
FROM fires
