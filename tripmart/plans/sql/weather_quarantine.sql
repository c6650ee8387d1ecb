-- {weather_reports}
SELECT path, reason FROM a WHERE reason IS NOT NULL
