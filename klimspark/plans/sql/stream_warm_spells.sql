-- Runs of at least 3 consecutive days above 20 degrees, and whether the station has reported since.
WITH d AS (
  SELECT station_id, obs_date, MAX(value) AS mx FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), i AS (
  SELECT *, obs_date - CAST(ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS island FROM d WHERE mx > 20
), l AS (
  SELECT station_id, MAX(obs_date) AS last_date FROM d GROUP BY 1
)
SELECT i.station_id, MIN(obs_date) AS start_date, MAX(obs_date) AS end_date, COUNT(*) AS n_days, MAX(mx) AS peak,
       MAX(obs_date) = last_date AS ongoing
FROM i JOIN l USING (station_id) GROUP BY i.station_id, island, last_date HAVING COUNT(*) >= 3
