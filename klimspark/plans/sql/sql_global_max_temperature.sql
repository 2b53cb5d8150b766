-- Highest usable temperature of the whole table.
SELECT MAX(value) AS max_value FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
