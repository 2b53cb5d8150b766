-- Both kernels at eleven times of 2013-06-04 for (58.4274, 14.826).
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
  SELECT target_time, CAST(TRY_CAST(split_part(target_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(target_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(target_time, ':', 3) AS INTEGER) AS INTEGER) AS ts
  FROM (VALUES ('24:00:00'), ('22:00:00'), ('20:00:00'), ('18:00:00'), ('16:00:00'), ('14:00:00'),
               ('12:00:00'), ('10:00:00'), ('08:00:00'), ('06:00:00'), ('04:00:00')) v(target_time)
), k AS (
  SELECT t.target_time, h.value,
         exp(-pow(12734e0 * asin(sqrt(LEAST(pow(sin((radians(h.latitude) - radians(58.4274)) / 2), 2) + cos(radians(58.4274)) * cos(radians(h.latitude)) * pow(sin((radians(h.longitude) - radians(14.826)) / 2), 2), 1.0))) / 100e0, 2)) AS kd,
         exp(-pow(date_diff('day', DATE '2013-06-04', h.obs_date) / 3e0, 2)) AS kt,
         exp(-pow((t.ts - h.obs_second) / 7200e0, 2)) AS ks
  FROM t JOIN h ON h.obs_date < DATE '2013-06-04'
), s AS (
  SELECT 'sum' AS kernel, target_time, SUM(kd + kt + ks) AS den, SUM((kd + kt + ks) * value) AS num FROM k GROUP BY 2
  UNION ALL
  SELECT 'product' AS kernel, target_time, SUM(kd * kt * ks) AS den, SUM((kd * kt * ks) * value) AS num FROM k GROUP BY 2
), g AS (
  SELECT kernel, target_time FROM (VALUES ('sum'), ('product')) kk(kernel) CROSS JOIN t
)
SELECT g.kernel, g.target_time, CASE WHEN s.den <> 0 THEN s.num / s.den END AS prediction
FROM g LEFT JOIN s ON g.kernel = s.kernel AND g.target_time = s.target_time
ORDER BY g.kernel, g.target_time DESC
