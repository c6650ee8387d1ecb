-- Per rider: rides, valid rides, riding seconds of valid rides, first and last start.
SELECT s.userid, count(*) AS rides,
       count(*) FILTER (WHERE r.starttime IS NOT NULL AND r.endtime IS NOT NULL AND r.starttime <= r.endtime) AS valid_rides,
       CAST(coalesce(sum(date_diff('second', r.starttime, r.endtime))
                     FILTER (WHERE r.starttime IS NOT NULL AND r.endtime IS NOT NULL AND r.starttime <= r.endtime), 0)
            AS BIGINT) AS riding_seconds,
       min(r.starttime) AS first_start, max(r.starttime) AS last_start
FROM bike_rides r JOIN subscriptions s ON r.subscriptionid = s.subscriptionid
WHERE s.userid IS NOT NULL
GROUP BY s.userid
