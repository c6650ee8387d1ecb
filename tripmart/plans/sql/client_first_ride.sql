-- First ride start per rider over all of the rider's subscriptions.
SELECT s.userid, min(r.starttime) AS first_ride
FROM bike_rides r JOIN subscriptions s ON r.subscriptionid = s.subscriptionid
WHERE s.userid IS NOT NULL AND r.starttime IS NOT NULL
GROUP BY s.userid
