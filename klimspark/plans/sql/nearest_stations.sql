-- The five positioned stations nearest to each forecast target.
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
), d AS (
  SELECT t.target_id, p.station_id, 12734e0 * asin(sqrt(LEAST(pow(sin((radians(p.latitude) - radians(t.latitude)) / 2), 2) + cos(radians(t.latitude)) * cos(radians(p.latitude)) * pow(sin((radians(p.longitude) - radians(t.longitude)) / 2), 2), 1.0))) AS distance_km
  FROM forecast_targets t CROSS JOIN pos p
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY target_id ORDER BY distance_km, station_id) AS INTEGER) AS rank FROM d
)
SELECT target_id, rank, station_id, distance_km FROM r WHERE rank <= 5
