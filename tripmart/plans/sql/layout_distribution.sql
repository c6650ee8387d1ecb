-- Rows, ride-id bounds and share of all rows per start month.
SELECT strftime(starttime, '%Y-%m') AS start_month, count(*) AS rides, min(rideid) AS min_rideid,
       max(rideid) AS max_rideid, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM bike_rides) AS share
FROM bike_rides GROUP BY start_month
