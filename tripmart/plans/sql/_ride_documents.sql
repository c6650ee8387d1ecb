-- Shared prefix: source rides with their export part (a ride of 2019-09-22 is in parts 1 and 2).
parts(part, lo, hi) AS (VALUES (1, DATE '2015-09-22', DATE '2019-09-22'),
                                    (2, DATE '2019-09-22', DATE '2021-09-22'),
                                    (3, DATE '2021-09-23', DATE '9999-12-31')),
docs AS (SELECT p.part, r.* FROM bike_rides r JOIN parts p ON CAST(r.starttime AS DATE) BETWEEN p.lo AND p.hi)
