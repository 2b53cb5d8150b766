-- Station numbers used by readings but missing from the station list.
SELECT 'temperature' AS source, station_id, COUNT(*) AS n_rows, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date
FROM temperature_readings WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 2
UNION ALL
SELECT 'precipitation' AS source, station_id, COUNT(*) AS n_rows, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date
FROM precipitation_readings WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 2
