-- History of the forecast for (58.4274, 14.826) on 2013-06-04.
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
)
SELECT r.station_id, r.obs_date, 12734e0 * asin(sqrt(LEAST(pow(sin((radians(p.latitude) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(p.latitude)) * pow(sin((radians(p.longitude) - radians(14.826)) / 2), 2), 1.0))) AS distance_km,
       CAST(date_diff('day', DATE '2013-06-04', r.obs_date) AS INTEGER) AS day_offset,
       CAST(TRY_CAST(split_part(r.obs_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(r.obs_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(r.obs_time, ':', 3) AS INTEGER) AS INTEGER) AS obs_second, r.value
FROM temperature_readings r JOIN pos p ON r.station_id = p.station_id
WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.obs_date < DATE '2013-06-04'
