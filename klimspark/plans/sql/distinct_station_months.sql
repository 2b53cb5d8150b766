-- Distinct (year, month, station) with a warm reading, 1950-2014.
SELECT DISTINCT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station_id
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND value > 10 AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
