-- Median slope and rising and falling pairs over all pairs of a station's months.
WITH anomalies AS (
WITH m AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
), n AS (
  SELECT station_id, month, AVG(mean) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
)
SELECT m.station_id, m.year, m.month, m.mean, n.normal, m.mean - n.normal AS anomaly
FROM m LEFT JOIN n ON m.station_id = n.station_id AND m.month = n.month
), known AS (
  SELECT station_id, year * 12 + month AS at, anomaly FROM anomalies WHERE anomaly IS NOT NULL
  QUALIFY COUNT(*) OVER (PARTITION BY station_id) >= 24
), sizes AS (
  SELECT station_id, COUNT(*) AS n FROM known GROUP BY station_id
), pairs AS (
  SELECT a.station_id, b.anomaly - a.anomaly AS change, (b.at - a.at) / 120.0 AS decades
  FROM known a JOIN known b ON a.station_id = b.station_id AND a.at < b.at
), found AS (
  SELECT station_id, quantile_cont(change / decades, 0.5) AS slope,
         COUNT(*) FILTER (change > 1e-9) AS n_rising, COUNT(*) FILTER (change < -1e-9) AS n_falling
  FROM pairs GROUP BY station_id
), scored AS (
  SELECT station_id, n AS n_months, slope, n_rising, n_falling,
         (n_rising - n_falling - sign(n_rising - n_falling)) / sqrt(n::DOUBLE * (n - 1) * (2 * n + 5) / 18) AS z
  FROM found JOIN sizes USING (station_id)
)
SELECT *, CASE WHEN z > 1.96 THEN 'warming' WHEN z < -1.96 THEN 'cooling' ELSE 'none' END AS trend FROM scored
