-- Midrange of each station's usable temperatures per day.
SELECT station_id, obs_date,
       CAST(CAST(MIN(value) AS DECIMAL(38,6)) + CAST(MAX(value) AS DECIMAL(38,6)) AS DOUBLE) / 2e0 AS midrange
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
