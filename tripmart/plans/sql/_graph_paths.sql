-- Shared prefix: the graph's lock, station and district edges and the ride edges, as text ids.
ls AS (SELECT DISTINCT CAST(lockid AS VARCHAR) AS lock, CAST(stationid AS VARCHAR) AS station
            FROM lock_slots WHERE stationid IS NOT NULL AND lockid IS NOT NULL),
sd AS (SELECT DISTINCT CAST(stationid AS VARCHAR) AS station, district FROM stations
       WHERE district IS NOT NULL AND district <> ''),
rides AS (SELECT DISTINCT CAST(rideid AS VARCHAR) AS ride, starttime, CAST(startlockid AS VARCHAR) AS slock,
                 CAST(endlockid AS VARCHAR) AS elock FROM bike_rides),
st AS (SELECT DISTINCT ride, slock AS lock FROM rides WHERE slock IN (SELECT lock FROM ls)),
en AS (SELECT DISTINCT ride, elock AS lock FROM rides WHERE elock IN (SELECT lock FROM ls))
