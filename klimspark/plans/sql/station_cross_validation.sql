-- Both kernels for every reading of June 2013, each paired with all earlier readings of the other stations.
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
), rows AS (
  SELECT station_id, obs_date, value, latitude, longitude, split_part(obs_time, ':', 1)::INT * 3600
         + split_part(obs_time, ':', 2)::INT * 60 + split_part(obs_time, ':', 3)::INT AS s
  FROM temperature_readings JOIN pos USING (station_id) WHERE value IS NOT NULL AND NOT isnan(value)
), wanted AS (
  SELECT *, ROW_NUMBER() OVER () AS i FROM rows WHERE obs_date BETWEEN DATE '2013-06-01' AND DATE '2013-06-30'
), pairs AS (
  SELECT w.i, r.value,
         exp(-pow(12734e0 * asin(sqrt(LEAST(pow(sin((radians(r.latitude) - radians(w.latitude)) / 2), 2) + cos(radians(w.latitude)) * cos(radians(r.latitude)) * pow(sin((radians(r.longitude) - radians(w.longitude)) / 2), 2), 1.0))) / 100, 2)) AS kd,
         exp(-pow((w.obs_date - r.obs_date) / 3.0, 2)) AS kt, exp(-pow((w.s - r.s) / 7200.0, 2)) AS ks
  FROM wanted w JOIN rows r ON r.station_id <> w.station_id AND r.obs_date < w.obs_date
), sums AS (
  SELECT i, 'sum' AS kernel, SUM((kd + kt + ks) * value) AS num, SUM(kd + kt + ks) AS den FROM pairs GROUP BY i
  UNION ALL
  SELECT i, 'product', SUM(kd * kt * ks * value), SUM(kd * kt * ks) FROM pairs GROUP BY i
), scored AS (
  SELECT k.kernel, w.station_id, CASE WHEN s.den >= 1e-300 THEN s.num / s.den END - w.value AS error
  FROM wanted w CROSS JOIN (VALUES ('sum'), ('product')) k(kernel) LEFT JOIN sums s ON s.i = w.i AND s.kernel = k.kernel
)
SELECT kernel, station_id, COUNT(error) AS n_evaluated, AVG(abs(error)) AS mae, sqrt(AVG(error * error)) AS rmse, AVG(error) AS bias
FROM scored GROUP BY kernel, station_id
