-- Station coordinates parsed from their (lat,lon) text.
SELECT stationid, TRY_CAST(nullif(regexp_extract(gpscoord, '^\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*,\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*\)\s*$', 1), '') AS DOUBLE) AS lat, TRY_CAST(nullif(regexp_extract(gpscoord, '^\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*,\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*\)\s*$', 2), '') AS DOUBLE) AS lon FROM stations
