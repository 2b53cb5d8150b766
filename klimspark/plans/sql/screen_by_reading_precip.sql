-- Stations whose highest temperature and highest single precipitation reading lie in open bands.
WITH t AS (
  SELECT station_id, MAX(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
), p AS (
  SELECT station_id, MAX(value) AS max_precip FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
)
SELECT station_id, max_temp, max_precip
FROM t JOIN p USING (station_id)
WHERE max_temp > 25 AND max_temp < 30 AND max_precip > 100 AND max_precip < 200
ORDER BY station_id DESC
