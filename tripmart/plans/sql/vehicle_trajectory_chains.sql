-- Consecutive rides per vehicle and whether the next ride starts at another station than this one ends.
WITH ls AS (SELECT lockid, stationid FROM lock_slots WHERE stationid IS NOT NULL),
x AS (SELECT r.vehicleid, r.rideid, r.starttime, s.stationid AS start_station, e.stationid AS end_station
      FROM bike_rides r LEFT JOIN ls s ON r.startlockid = s.lockid LEFT JOIN ls e ON r.endlockid = e.lockid
      WHERE r.vehicleid IS NOT NULL),
y AS (SELECT vehicleid, rideid, end_station, lead(rideid) OVER w AS next_rideid, lead(start_station) OVER w AS next_start
      FROM x WINDOW w AS (PARTITION BY vehicleid ORDER BY starttime NULLS LAST, rideid))
SELECT vehicleid, rideid, next_rideid, next_start <> end_station AS gap FROM y WHERE next_rideid IS NOT NULL
