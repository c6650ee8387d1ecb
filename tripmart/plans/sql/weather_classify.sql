-- {weather_reports}
SELECT zipcode, report_date, report_hour, CAST(weather_sk AS BIGINT) AS weather_sk,
       CASE weather_sk WHEN 1 THEN 'onaangenaam' WHEN 2 THEN 'aangenaam' ELSE 'neutraal' END AS weather_type
FROM classified
