-- {ride_documents}
SELECT DISTINCT rideid, starttime, endtime, startpoint, endpoint
FROM docs WHERE starttime >= TIMESTAMP '2020-01-01 00:00:00' AND starttime < TIMESTAMP '2020-01-23 00:00:00'
ORDER BY starttime, rideid LIMIT 10
