-- Readings of positioned stations with the station's distance to (58.4274, 14.826).
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
)
SELECT r.*, 12734e0 * asin(sqrt(LEAST(pow(sin((radians(p.latitude) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(p.latitude)) * pow(sin((radians(p.longitude) - radians(14.826)) / 2), 2), 1.0))) AS distance_km
FROM temperature_readings r JOIN pos p ON r.station_id = p.station_id
