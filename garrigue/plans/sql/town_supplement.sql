-- Each town's earliest geocoded position.
SELECT dep, ville, latitude, longitude
FROM geocoder_supplement_build
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dep, ville ORDER BY reply_id, feature_no) = 1
