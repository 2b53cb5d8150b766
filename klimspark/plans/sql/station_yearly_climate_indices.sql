-- Yearly climate indices per station from each day's lowest and highest usable temperature.
WITH d AS (
  SELECT station_id, obs_date, MIN(value) AS mn, MAX(value) AS mx FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       COUNT(*) AS days_with_data,
       COUNT(*) FILTER (WHERE mn < 0) AS frost_days,
       COUNT(*) FILTER (WHERE mx < 0) AS ice_days,
       COUNT(*) FILTER (WHERE mx > 25) AS summer_days,
       COUNT(*) FILTER (WHERE mn > 20) AS tropical_nights,
       CAST(SUM(greatest(CAST(mn AS DECIMAL(38,6)) + CAST(mx AS DECIMAL(38,6)) - 10, 0)) AS DOUBLE) / 2 AS growing_degree_days
FROM d GROUP BY 1, 2
