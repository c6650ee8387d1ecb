-- Departures and distinct days per cleansed district and start hour.
SELECT array_to_string(list_transform(regexp_extract_all(regexp_replace(CASE WHEN s.district IS NULL OR s.district = '' THEN 'Onbekend' ELSE s.district END, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS district, CAST(hour(r.starttime) AS INTEGER) AS hour,
       count(*) AS rides, count(DISTINCT CAST(r.starttime AS DATE)) AS days
FROM bike_rides r JOIN lock_slots l ON r.startlockid = l.lockid JOIN stations s ON l.stationid = s.stationid
WHERE r.starttime IS NOT NULL
GROUP BY 1, 2
