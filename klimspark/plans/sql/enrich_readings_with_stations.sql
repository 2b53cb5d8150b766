-- Readings joined to station name, height and position.
SELECT t.*, s.name, s.height, s.latitude, s.longitude
FROM temperature_readings t JOIN stations s ON t.station_id = s.station_id
