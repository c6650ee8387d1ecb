-- Departures, arrivals and net flow per station and day.
WITH ls AS (SELECT lockid, stationid FROM lock_slots WHERE stationid IS NOT NULL),
moves AS (
  SELECT ls.stationid, CAST(r.starttime AS DATE) AS day, 1 AS d, 0 AS a
  FROM bike_rides r JOIN ls ON r.startlockid = ls.lockid WHERE r.starttime IS NOT NULL
  UNION ALL
  SELECT ls.stationid, CAST(r.endtime AS DATE) AS day, 0 AS d, 1 AS a
  FROM bike_rides r JOIN ls ON r.endlockid = ls.lockid WHERE r.endtime IS NOT NULL)
SELECT stationid, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM moves GROUP BY stationid, day
