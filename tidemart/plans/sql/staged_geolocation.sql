-- Address points as staged: zip prefix as an integer, coordinates as doubles.
SELECT CAST(regexp_replace(geolocation_zip_code_prefix, '^[\t\n\v\f\r\x{85}\pZ]+|[\t\n\v\f\r\x{85}\pZ]+$', '', 'g') AS BIGINT) AS geolocation_zip_code_prefix,
       CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
       CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
       geolocation_city,
       geolocation_state
FROM geolocation_dataset
