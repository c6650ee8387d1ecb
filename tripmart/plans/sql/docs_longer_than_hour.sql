-- {ride_documents}
SELECT part, rideid, starttime, endtime, epoch_ms(endtime) - epoch_ms(starttime) AS duration_ms
FROM docs WHERE epoch_ms(endtime) - epoch_ms(starttime) > 3600000
