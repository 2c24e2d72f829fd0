-- Distinct coordinates per postcode prefix, with city spellings that differ in case, accents or blanks taken as one.
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')) AS city_key,
       geolocation_state AS state, geolocation_lat AS lat, geolocation_lng AS lng, count(*) AS "rows"
FROM geolocation GROUP BY ALL
