-- Rides and distinct riders per subscription type and start month.
SELECT s.subscriptiontypeid, strftime(r.starttime, '%Y-%m') AS month, count(*) AS rides,
       count(DISTINCT s.userid) AS riders
FROM bike_rides r JOIN subscriptions s ON r.subscriptionid = s.subscriptionid
GROUP BY s.subscriptiontypeid, month
