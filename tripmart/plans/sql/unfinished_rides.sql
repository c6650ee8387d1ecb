-- Rides with a problem, the first that applies.
SELECT rideid, starttime, vehicleid, problem FROM (
  SELECT r.rideid, r.starttime, r.vehicleid,
         CASE WHEN r.endtime IS NULL THEN 'no_end_time'
              WHEN r.starttime > r.endtime THEN 'reversed'
              WHEN r.endlockid IS NULL THEN 'no_end_lock'
              WHEN NOT EXISTS (SELECT 1 FROM lock_slots l WHERE l.lockid = r.endlockid) THEN 'unknown_end_lock'
              WHEN r.startlockid IS NULL THEN 'no_start_lock'
              WHEN NOT EXISTS (SELECT 1 FROM lock_slots l WHERE l.lockid = r.startlockid) THEN 'unknown_start_lock'
         END AS problem
  FROM bike_rides r) t
WHERE problem IS NOT NULL
