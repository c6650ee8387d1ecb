-- {graph_paths}
SELECT d1.district AS start_district, d2.district AS end_district, count(*) AS rides
FROM st JOIN ls l1 ON st.lock = l1.lock JOIN sd d1 ON l1.station = d1.station
JOIN en ON en.ride = st.ride JOIN ls l2 ON en.lock = l2.lock JOIN sd d2 ON l2.station = d2.station
WHERE d1.district <> d2.district
GROUP BY 1, 2 ORDER BY rides DESC, start_district, end_district LIMIT 10
