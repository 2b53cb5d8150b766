-- The twenty coldest years by lowest reading, ties by year.
SELECT CAST(year(obs_date) AS INTEGER) AS year, MIN(value) AS min_value
FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
ORDER BY min_value, year
LIMIT 20
