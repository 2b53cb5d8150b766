-- Each station's highest daily precipitation total.
WITH d AS (
  SELECT station_id, obs_date, SUM(CAST(value AS DECIMAL(38,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
)
SELECT station_id, CAST(MAX(total) AS DOUBLE) AS max_total FROM d GROUP BY 1
