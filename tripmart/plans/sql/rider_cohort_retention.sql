-- Riders per first-ride month and months since it.
WITH x AS (SELECT DISTINCT s.userid, date_trunc('month', r.starttime) AS m
           FROM bike_rides r JOIN subscriptions s ON r.subscriptionid = s.subscriptionid
           WHERE s.userid IS NOT NULL AND r.starttime IS NOT NULL),
f AS (SELECT userid, min(m) AS cohort FROM x GROUP BY userid),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.cohort, x.m) AS INTEGER) AS months_since,
       any_value(sz.cohort_size) AS cohort_size, count(*) AS active_riders
FROM x JOIN f ON x.userid = f.userid JOIN sz ON f.cohort = sz.cohort
GROUP BY 1, 2
