-- Stations whose highest temperature and highest daily precipitation total lie in closed bands.
WITH t AS (
  SELECT station_id, MAX(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
), pd AS (
  SELECT station_id, obs_date, SUM(CAST(value AS DECIMAL(38,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), p AS (
  SELECT station_id, CAST(MAX(total) AS DOUBLE) AS max_daily_precip FROM pd GROUP BY 1
)
SELECT station_id, max_temp, max_daily_precip
FROM t JOIN p USING (station_id)
WHERE max_temp BETWEEN 25 AND 30 AND max_daily_precip BETWEEN 100 AND 200
