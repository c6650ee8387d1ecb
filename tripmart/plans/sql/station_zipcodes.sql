-- Distinct stored station zipcodes.
SELECT DISTINCT zipcode FROM stations
