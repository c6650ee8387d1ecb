-- The calendar over the ride start dates, numbered in date order.
WITH b AS (SELECT CAST(min(starttime) AS DATE) AS lo, CAST(max(starttime) AS DATE) AS hi FROM bike_rides),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_sk, date, CAST(day(date) AS SMALLINT) AS day_of_month,
       CAST(month(date) AS SMALLINT) AS month, CAST(year(date) AS SMALLINT) AS year,
       CAST(isodow(date) - 1 AS SMALLINT) AS day_of_week, CAST(dayofyear(date) AS SMALLINT) AS day_of_year,
       dayname(date) AS weekday, monthname(date) AS month_name, CAST(quarter(date) AS SMALLINT) AS quarter
FROM d
