-- The twenty hottest years by highest reading, ties by year.
SELECT CAST(year(obs_date) AS INTEGER) AS year, MAX(value) AS max_value
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
ORDER BY max_value DESC, year
LIMIT 20
