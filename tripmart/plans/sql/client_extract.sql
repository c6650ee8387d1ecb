-- One client candidate per rider and subscription type.
SELECT r.userid, r.name,
       regexp_replace(coalesce(r.street, '') || ' ' || coalesce(r.number, '') || chr(10)
                      || coalesce(r.zipcode, '') || ' ' || coalesce(r.city, ''), '^\s+|\s+$', '', 'g') AS address,
       r.country_code, s.subscriptiontypeid, min(s.validfrom) AS validfrom
FROM riders r JOIN subscriptions s ON r.userid = s.userid
GROUP BY r.userid, r.name, address, r.country_code, s.subscriptiontypeid
