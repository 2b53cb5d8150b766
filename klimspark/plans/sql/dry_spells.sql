-- Runs of at least 5 consecutive reported days whose exact precipitation total is below 1 mm.
WITH d AS (
  SELECT station_id, obs_date, SUM(CAST(value AS DECIMAL(38,6))) AS total FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2 HAVING SUM(CAST(value AS DECIMAL(38,6))) < 1
), i AS (
  SELECT *, obs_date - CAST(ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS island FROM d
)
SELECT station_id, MIN(obs_date) AS start_date, MAX(obs_date) AS end_date, COUNT(*) AS days,
       CAST(SUM(total) AS DOUBLE) AS total
FROM i GROUP BY station_id, island HAVING COUNT(*) >= 5
