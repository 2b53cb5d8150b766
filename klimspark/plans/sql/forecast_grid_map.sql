-- Sum kernel forecast on a 0.5 degree grid, 55.5-69.0 N and 11.0-24.0 E, 2013-06-04 12:00:00.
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
  SELECT CAST(55.5 + i * 0.5 AS DOUBLE) AS latitude, CAST(11.0 + j * 0.5 AS DOUBLE) AS longitude
  FROM range(28) a(i) CROSS JOIN range(27) b(j)
), w AS (
  SELECT t.latitude, t.longitude, h.value,
         exp(-pow(12734e0 * asin(sqrt(LEAST(pow(sin((radians(h.latitude) - radians(t.latitude)) / 2), 2) + cos(radians(t.latitude)) * cos(radians(h.latitude)) * pow(sin((radians(h.longitude) - radians(t.longitude)) / 2), 2), 1.0))) / 100e0, 2))
         + exp(-pow(date_diff('day', DATE '2013-06-04', h.obs_date) / 3e0, 2))
         + exp(-pow((43200 - h.obs_second) / 7200e0, 2)) AS w
  FROM t JOIN h ON h.obs_date < DATE '2013-06-04'
)
SELECT t.latitude, t.longitude, COUNT(w.value) AS n_history,
       CASE WHEN COUNT(w.value) > 0 AND SUM(w.w) <> 0 THEN SUM(w.w * w.value) / SUM(w.w) END AS prediction
FROM t LEFT JOIN w ON t.latitude = w.latitude AND t.longitude = w.longitude
GROUP BY t.latitude, t.longitude
