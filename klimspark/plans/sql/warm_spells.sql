-- Runs of at least 3 consecutive days whose highest usable temperature exceeds 20 degrees.
WITH d AS (
  SELECT station_id, obs_date, MAX(value) AS mx FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2 HAVING MAX(value) > 20
), i AS (
  SELECT *, obs_date - CAST(ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS island FROM d
)
SELECT station_id, MIN(obs_date) AS start_date, MAX(obs_date) AS end_date, COUNT(*) AS days, MAX(mx) AS peak_value
FROM i GROUP BY station_id, island HAVING COUNT(*) >= 3
