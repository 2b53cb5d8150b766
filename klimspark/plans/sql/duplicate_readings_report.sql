-- Observation keys held by two or more rows.
SELECT station_id, obs_date, obs_time, COUNT(*) AS n_rows,
       COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM temperature_readings
GROUP BY 1, 2, 3
HAVING COUNT(*) >= 2
