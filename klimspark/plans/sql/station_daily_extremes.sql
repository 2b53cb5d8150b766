-- Lowest and highest usable temperature per station and day.
SELECT station_id, obs_date, MIN(value) AS min_value, MAX(value) AS max_value
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
