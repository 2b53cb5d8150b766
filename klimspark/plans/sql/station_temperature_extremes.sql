-- Lowest, highest and number of usable temperatures per station.
SELECT station_id, MIN(value) AS min_value, MAX(value) AS max_value, COUNT(*) AS n
FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
