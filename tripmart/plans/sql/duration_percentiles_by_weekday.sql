-- Nearest-rank median and 90th percentile, and maximum, of valid ride seconds per weekday.
WITH v AS (SELECT dayname(starttime) AS weekday, date_diff('second', starttime, endtime) AS secs
           FROM bike_rides WHERE starttime IS NOT NULL AND endtime IS NOT NULL AND starttime <= endtime),
o AS (SELECT weekday, secs, row_number() OVER (PARTITION BY weekday ORDER BY secs) AS rn,
             count(*) OVER (PARTITION BY weekday) AS n FROM v)
SELECT weekday, any_value(n) AS rides,
       min(secs) FILTER (WHERE rn = ceil(0.5 * n)) AS median_seconds,
       min(secs) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_seconds,
       max(secs) AS max_seconds
FROM o GROUP BY weekday
