-- Precipitation total per station and day.
SELECT station_id, obs_date, CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS total
FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
