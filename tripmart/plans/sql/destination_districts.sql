-- {graph_paths}
SELECT d2.district AS district, count(*) AS rides
FROM st JOIN ls l1 ON st.lock = l1.lock
JOIN (SELECT DISTINCT ride, starttime FROM rides) rt ON rt.ride = st.ride
JOIN en ON en.ride = st.ride JOIN ls l2 ON en.lock = l2.lock JOIN sd d2 ON l2.station = d2.station
WHERE l1.station = '1' AND st.lock <> en.lock
  AND hour(rt.starttime) * 3600 + minute(rt.starttime) * 60 + second(rt.starttime) >= 8 * 3600
  AND hour(rt.starttime) * 3600 + minute(rt.starttime) * 60 + second(rt.starttime) < 9 * 3600
GROUP BY 1
