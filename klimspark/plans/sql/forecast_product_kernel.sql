-- Product kernel forecast for every target, by pairing it with every earlier reading.
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
), h AS (
  SELECT r.obs_date, CAST(TRY_CAST(split_part(r.obs_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(r.obs_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(r.obs_time, ':', 3) AS INTEGER) AS INTEGER) AS obs_second, r.value, p.latitude, p.longitude
  FROM temperature_readings r JOIN pos p ON r.station_id = p.station_id
  WHERE r.value IS NOT NULL AND NOT isnan(r.value)
), t AS (
  SELECT target_id, latitude AS t_lat, longitude AS t_lon, target_date, CAST(TRY_CAST(split_part(target_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(target_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(target_time, ':', 3) AS INTEGER) AS INTEGER) AS ts FROM forecast_targets
), w AS (
  SELECT t.target_id, h.value,
         exp(-pow(12734e0 * asin(sqrt(LEAST(pow(sin((radians(h.latitude) - radians(t.t_lat)) / 2), 2) + cos(radians(t.t_lat)) * cos(radians(h.latitude)) * pow(sin((radians(h.longitude) - radians(t.t_lon)) / 2), 2), 1.0))) / 100e0, 2))
         * exp(-pow(date_diff('day', t.target_date, h.obs_date) / 3e0, 2))
         * exp(-pow((t.ts - h.obs_second) / 7200e0, 2)) AS w
  FROM t JOIN h ON h.obs_date < t.target_date
)
SELECT t.target_id, COUNT(w.value) AS n_history,
       CASE WHEN COUNT(w.value) > 0 AND SUM(w.w) <> 0 THEN SUM(w.w * w.value) / SUM(w.w) END AS prediction
FROM t LEFT JOIN w ON t.target_id = w.target_id
GROUP BY t.target_id
