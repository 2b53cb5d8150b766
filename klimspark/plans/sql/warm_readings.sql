-- Temperature readings strictly above 10 degrees, 1950-2014.
SELECT * FROM temperature_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND value > 10 AND obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
