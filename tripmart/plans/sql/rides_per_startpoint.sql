-- {ride_documents}
SELECT startpoint, count(*) AS rides FROM docs GROUP BY startpoint
