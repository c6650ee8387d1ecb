-- Ride starts per weekday and hour, and their mean per calendar day of that weekday in the ride span.
WITH b AS (SELECT CAST(min(starttime) AS DATE) AS lo, CAST(max(starttime) AS DATE) AS hi FROM bike_rides),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM b),
days AS (SELECT isodow(day) - 1 AS day_of_week, count(*) AS ndays FROM d GROUP BY 1)
SELECT CAST(isodow(r.starttime) - 1 AS INTEGER) AS day_of_week, CAST(hour(r.starttime) AS INTEGER) AS hour,
       count(*) AS rides, CAST(count(*) AS DOUBLE) / any_value(days.ndays) AS mean_rides_per_day
FROM bike_rides r JOIN days ON isodow(r.starttime) - 1 = days.day_of_week
WHERE r.starttime IS NOT NULL
GROUP BY 1, 2
