-- Vehicles with at least 50 rides started after their last maintenance.
SELECT v.vehicleid, v.lastmaintenanceon, count(*) AS rides_since
FROM vehicles v JOIN bike_rides r ON r.vehicleid = v.vehicleid
WHERE v.lastmaintenanceon IS NULL OR r.starttime > v.lastmaintenanceon
GROUP BY v.vehicleid, v.lastmaintenanceon
HAVING count(*) >= 50
