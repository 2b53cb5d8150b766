-- Station rows of numbers whose rows are all identical, once each.
WITH v AS (SELECT DISTINCT * FROM stations),
     ok AS (SELECT station_id FROM v GROUP BY 1 HAVING COUNT(*) = 1)
SELECT v.* FROM v JOIN ok USING (station_id)
