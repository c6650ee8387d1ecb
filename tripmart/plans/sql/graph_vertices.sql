-- Every vertex of the ride graph with its label and one identifying property.
SELECT DISTINCT 'District' AS label, district AS id, CAST(NULL AS VARCHAR) AS property
FROM stations WHERE district IS NOT NULL AND district <> ''
UNION ALL
SELECT 'Station', CAST(stationid AS VARCHAR), zipcode FROM stations
UNION ALL
SELECT 'Station', CAST(stationid AS VARCHAR), CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT stationid FROM lock_slots
      WHERE stationid IS NOT NULL AND stationid NOT IN (SELECT stationid FROM stations WHERE stationid IS NOT NULL)) b
UNION ALL
SELECT 'Lock', CAST(lockid AS VARCHAR), CAST(stationlocknr AS VARCHAR) FROM lock_slots WHERE stationid IS NOT NULL
UNION ALL
SELECT 'Vehicle', CAST(vehicleid AS VARCHAR), serialnumber FROM vehicles
UNION ALL
SELECT 'User', CAST(userid AS VARCHAR), email FROM riders
UNION ALL
SELECT 'Ride', CAST(rideid AS VARCHAR), strftime(starttime, '%Y-%m-%d %H:%M:%S') FROM bike_rides
