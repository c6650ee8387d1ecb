WITH span AS (SELECT min(starttime)::date AS a, max(starttime)::date AS b FROM bike_rides),
minutes AS (SELECT vehicleid, starttime AS s, endtime AS e FROM bike_rides WHERE starttime < endtime),
days AS (
  SELECT v.vehicleid, d::date AS day FROM vehicles v LEFT JOIN vehicle_service x USING (vehicleid), span,
    generate_series(a::timestamp, b::timestamp, INTERVAL 1 DAY) AS g(d)
  WHERE (inserviceon IS NULL OR d >= inserviceon) AND (retiredon IS NULL OR d <= retiredon)),
cut AS (
  SELECT vehicleid, day, greatest(s, day::timestamp) AS s, least(e, day::timestamp + INTERVAL 1 DAY) AS e
  FROM days JOIN minutes USING (vehicleid) WHERE s < day::timestamp + INTERVAL 1 DAY AND e > day::timestamp),
fresh AS (
  SELECT *, greatest(s, max(e) OVER (PARTITION BY vehicleid, day ORDER BY s, e
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS f FROM cut)
SELECT vehicleid, day, coalesce(sum(CASE WHEN e > f THEN epoch_us(e) - epoch_us(f) END), 0) / 86400000000.0 AS utilisation
FROM days LEFT JOIN fresh USING (vehicleid, day) GROUP BY ALL
