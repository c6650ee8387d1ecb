-- The five vehicles used by most distinct rides (only vehicles that exist).
SELECT r.vehicleid, count(DISTINCT r.rideid) AS rides
FROM bike_rides r WHERE r.vehicleid IN (SELECT vehicleid FROM vehicles)
GROUP BY r.vehicleid ORDER BY rides DESC, r.vehicleid LIMIT 5
