-- {weather_reports}
SELECT zipcode, report_date, report_hour, main_condition, temp_kelvin, has_rain, path FROM reports
