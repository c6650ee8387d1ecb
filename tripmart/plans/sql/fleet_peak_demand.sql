WITH span AS (SELECT min(starttime)::date AS a, max(starttime)::date AS b FROM bike_rides),
days AS (SELECT d::date AS day FROM span, generate_series(a::timestamp, b::timestamp, INTERVAL 1 DAY) AS g(d)),
valid AS (SELECT vehicleid, starttime, endtime FROM bike_rides WHERE vehicleid IS NOT NULL AND starttime < endtime),
moments AS (
  SELECT starttime AS moment FROM valid UNION SELECT day::timestamp FROM days),
riding AS (
  SELECT moment, count(DISTINCT vehicleid) AS n FROM moments JOIN valid ON starttime <= moment AND endtime > moment GROUP BY moment),
peak AS (SELECT moment::date AS day, max(n) AS peak_riding, arg_max(moment, (n, -epoch_us(moment))) AS peak_at FROM riding GROUP BY 1)
SELECT day, coalesce(peak_riding, 0) AS peak_riding, peak_at,
  (SELECT count(*) FROM vehicles v LEFT JOIN vehicle_service x USING (vehicleid)
   WHERE (inserviceon IS NULL OR day >= inserviceon) AND (retiredon IS NULL OR day <= retiredon)) AS in_service
FROM days LEFT JOIN peak USING (day)
