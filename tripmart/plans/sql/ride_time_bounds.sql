-- Earliest and latest ride start over all rides.
SELECT min(starttime) AS min_starttime, max(starttime) AS max_starttime FROM bike_rides
