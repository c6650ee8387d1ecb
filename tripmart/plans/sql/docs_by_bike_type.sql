-- {ride_documents}
SELECT d.part, d.rideid, d.starttime, d.vehicleid
FROM docs d
WHERE EXISTS (SELECT 1 FROM vehicles v JOIN bikelots l ON l.bikelotid = v.bikelotid
              JOIN bike_types t ON t.biketypeid = l.biketypeid
              WHERE v.vehicleid = d.vehicleid AND t.biketypedescription = 'E-bike')
