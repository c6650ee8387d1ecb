-- Every distinct edge of the ride graph, ids as text; ride edges only where the target vertex exists.
SELECT DISTINCT rel, src, dst FROM (
  SELECT 'STATION_IN_DISTRICT' AS rel, CAST(stationid AS VARCHAR) AS src, district AS dst
  FROM stations WHERE district IS NOT NULL AND district <> ''
  UNION ALL
  SELECT 'LOCK_IN_STATION', CAST(lockid AS VARCHAR), CAST(stationid AS VARCHAR) FROM lock_slots WHERE stationid IS NOT NULL
  UNION ALL
  SELECT 'STARTS_AT', CAST(rideid AS VARCHAR), CAST(startlockid AS VARCHAR) FROM bike_rides
  WHERE startlockid IN (SELECT lockid FROM lock_slots WHERE stationid IS NOT NULL)
  UNION ALL
  SELECT 'ENDS_AT', CAST(rideid AS VARCHAR), CAST(endlockid AS VARCHAR) FROM bike_rides
  WHERE endlockid IN (SELECT lockid FROM lock_slots WHERE stationid IS NOT NULL)
  UNION ALL
  SELECT 'USES', CAST(rideid AS VARCHAR), CAST(vehicleid AS VARCHAR) FROM bike_rides
  WHERE vehicleid IN (SELECT vehicleid FROM vehicles)
  UNION ALL
  SELECT 'INITIATED_BY', CAST(r.rideid AS VARCHAR), CAST(s.userid AS VARCHAR)
  FROM bike_rides r JOIN subscriptions s ON r.subscriptionid = s.subscriptionid
  WHERE s.userid IN (SELECT userid FROM riders)) e
