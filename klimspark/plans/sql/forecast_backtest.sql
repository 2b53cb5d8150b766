-- Errors of both kernels on station 54290's June 2013 readings, each predicted from earlier days.
WITH pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
), h AS (
  SELECT r.obs_date, CAST(TRY_CAST(split_part(r.obs_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(r.obs_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(r.obs_time, ':', 3) AS INTEGER) AS INTEGER) AS obs_second, r.value, p.latitude, p.longitude
  FROM temperature_readings r JOIN pos p ON r.station_id = p.station_id
  WHERE r.value IS NOT NULL AND NOT isnan(r.value)
), e AS (
  SELECT ROW_NUMBER() OVER () AS eid, r.obs_date, CAST(TRY_CAST(split_part(r.obs_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(r.obs_time, ':', 2) AS INTEGER) * 60 + TRY_CAST(split_part(r.obs_time, ':', 3) AS INTEGER) AS INTEGER) AS ts, r.value AS label,
         p.latitude AS t_lat, p.longitude AS t_lon
  FROM temperature_readings r JOIN pos p ON r.station_id = p.station_id
  WHERE r.station_id = '54290' AND r.value IS NOT NULL AND NOT isnan(r.value)
    AND r.obs_date BETWEEN DATE '2013-06-01' AND DATE '2013-06-30'
), pr AS (
  SELECT e.eid, h.value,
         12734e0 * asin(sqrt(LEAST(pow(sin((radians(h.latitude) - radians(e.t_lat)) / 2), 2) + cos(radians(e.t_lat)) * cos(radians(h.latitude)) * pow(sin((radians(h.longitude) - radians(e.t_lon)) / 2), 2), 1.0))) AS km,
         CAST(date_diff('day', e.obs_date, h.obs_date) AS DOUBLE) AS days,
         CAST(e.ts - h.obs_second AS DOUBLE) AS secs
  FROM e JOIN h ON h.obs_date < e.obs_date
), k AS (
  SELECT eid, value, exp(-pow(km / 100e0, 2)) AS kd, exp(-pow(days / 3e0, 2)) AS kt, exp(-pow(secs / 7200e0, 2)) AS ks
  FROM pr
), p AS (
  SELECT 'sum' AS kernel, eid, SUM(kd + kt + ks) AS den, SUM((kd + kt + ks) * value) AS num FROM k GROUP BY 2
  UNION ALL
  SELECT 'product' AS kernel, eid, SUM(kd * kt * ks) AS den, SUM((kd * kt * ks) * value) AS num FROM k GROUP BY 2
), err AS (
  SELECT p.kernel, p.num / p.den - e.label AS d FROM p JOIN e USING (eid) WHERE p.den <> 0
)
SELECT kk.kernel, COUNT(err.d) AS n_evaluated, AVG(abs(err.d)) AS mae, sqrt(AVG(err.d * err.d)) AS rmse, AVG(err.d) AS bias
FROM (VALUES ('sum'), ('product')) kk(kernel) LEFT JOIN err ON kk.kernel = err.kernel
GROUP BY kk.kernel
