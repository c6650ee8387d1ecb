-- {graph_paths}
, uses AS (SELECT DISTINCT CAST(rideid AS VARCHAR) AS ride, CAST(vehicleid AS VARCHAR) AS vehicle
           FROM bike_rides WHERE vehicleid IN (SELECT vehicleid FROM vehicles)),
times AS (SELECT CAST(rideid AS VARCHAR) AS ride, starttime, endtime FROM bike_rides),
arr AS (SELECT u.vehicle, l.station, max(t.endtime) AS last_arrival
        FROM uses u JOIN times t ON t.ride = u.ride JOIN en ON en.ride = u.ride JOIN ls l ON l.lock = en.lock
        GROUP BY 1, 2),
idle AS (SELECT a.*, date_sub('month', a.last_arrival, TIMESTAMP '2023-11-15 12:00:00') AS months FROM arr a
         WHERE a.last_arrival IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM uses u JOIN times t ON t.ride = u.ride
                           WHERE u.vehicle = a.vehicle AND t.starttime > a.last_arrival)),
secs AS (SELECT *, date_diff('second', last_arrival + months * INTERVAL 1 MONTH, TIMESTAMP '2023-11-15 12:00:00') AS s
         FROM idle)
SELECT CAST(vehicle AS BIGINT) AS vehicleid, CAST(station AS BIGINT) AS stationid, last_arrival,
       CAST(s // 86400 AS BIGINT) AS days_idle, CAST((s % 86400) // 3600 AS BIGINT) AS hours_idle,
       CAST((s % 86400) // 60 AS BIGINT) AS minutes_idle
FROM secs ORDER BY days_idle DESC, hours_idle DESC, minutes_idle DESC, vehicleid, stationid LIMIT 10
