-- Plain mean of usable readings per station and month, 1960-2014.
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station_id,
       CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3
ORDER BY station_id DESC, year DESC, month DESC
