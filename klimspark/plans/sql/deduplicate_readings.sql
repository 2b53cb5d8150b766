-- Distinct full reading rows.
SELECT DISTINCT * FROM temperature_readings
