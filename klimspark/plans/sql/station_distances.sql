-- Great-circle distance from every positioned station to (58.4274, 14.826).
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
)
SELECT station_id, 12734e0 * asin(sqrt(LEAST(pow(sin((radians(latitude) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(14.826)) / 2), 2), 1.0))) AS distance_km FROM pos
