-- Rides and valid riding seconds per vehicle and start month.
SELECT vehicleid, strftime(starttime, '%Y-%m') AS month, count(*) AS rides,
       CAST(coalesce(sum(date_diff('second', starttime, endtime))
                     FILTER (WHERE endtime IS NOT NULL AND starttime <= endtime), 0) AS BIGINT) AS riding_seconds
FROM bike_rides
WHERE vehicleid IS NOT NULL AND starttime IS NOT NULL
GROUP BY vehicleid, month
