-- Shared prefix: every weather file assessed, with its parsed fields and first reason it cannot be used.
f AS (
  SELECT path, body,
         regexp_extract(path, '^weather/([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})h\.json$', 1) AS z,
         regexp_extract(path, '^weather/([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})h\.json$', 2) AS d,
         regexp_extract(path, '^weather/([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})h\.json$', 3) AS h
  FROM weather_files),
a AS (
  SELECT path, body, z AS zipcode, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS report_date,
         TRY_CAST(h AS INTEGER) AS report_hour,
         CASE WHEN z = '' OR try_strptime(d, '%Y-%m-%d') IS NULL
                   OR strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') <> d
                   OR TRY_CAST(h AS INTEGER) NOT BETWEEN 0 AND 23 THEN 'bad_path'
              WHEN body IS NULL OR regexp_replace(body, '\s', '', 'g') = '' THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' THEN 'unparsable'
         END AS reason
  FROM f),
reports AS (
  SELECT zipcode, report_date, report_hour, json_extract_string(body, '$.weather[0].main') AS main_condition,
         CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp_kelvin,
         json_extract(body, '$.rain') IS NOT NULL AS has_rain, path
  FROM a WHERE reason IS NULL),
classified AS (
  SELECT zipcode, report_date, report_hour,
         CASE WHEN lower(main_condition) LIKE '%rain%' OR lower(main_condition) = 'snow' THEN 1
              WHEN lower(main_condition) = 'clear' AND CAST(temp_kelvin AS DECIMAL(20, 6)) - 273.15 > 15 THEN 2
              ELSE 3 END AS weather_sk
  FROM reports)
