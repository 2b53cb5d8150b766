-- Stations whose highest usable temperature lies in [25, 30].
SELECT station_id, MAX(value) AS max_value FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1 HAVING MAX(value) BETWEEN 25 AND 30
