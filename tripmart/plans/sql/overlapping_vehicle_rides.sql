SELECT a.rideid, b.rideid AS other_rideid, a.vehicleid, b.starttime AS overlap_start,
       least(a.endtime, b.endtime) AS overlap_end
FROM bike_rides a JOIN bike_rides b ON a.vehicleid = b.vehicleid
WHERE a.starttime < a.endtime AND b.starttime < b.endtime AND b.starttime < a.endtime
  AND (a.starttime < b.starttime OR (a.starttime = b.starttime AND a.rideid < b.rideid))
