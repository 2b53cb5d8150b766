-- The catalog table holds exactly the input readings.
SELECT * FROM temperature_readings
