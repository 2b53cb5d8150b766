-- Monthly means with the shift at a significant break added to earlier years.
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
), pos AS (
  SELECT station_id, MIN(latitude) AS latitude, MIN(longitude) AS longitude
  FROM stations GROUP BY station_id
  HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*)
     AND MIN(latitude) = MAX(latitude) AND MIN(longitude) = MAX(longitude)
), cells AS (
  SELECT year, month, floor(latitude) AS lat, floor(longitude) AS lon, AVG(anomaly) AS anomaly, COUNT(*) AS n
  FROM anomalies JOIN pos USING (station_id) WHERE anomaly IS NOT NULL GROUP BY ALL
), network AS (
  SELECT year, month, SUM(anomaly * cos(radians(lat + 0.5))) / SUM(cos(radians(lat + 0.5))) AS anomaly,
         COUNT(*) AS n_cells, CAST(SUM(n) AS BIGINT) AS n_stations
  FROM cells GROUP BY year, month
), yearly AS (
  SELECT a.station_id, a.year, AVG(a.anomaly - i.anomaly) AS x
  FROM anomalies a JOIN pos USING (station_id) JOIN network i ON i.year = a.year AND i.month = a.month
  WHERE a.anomaly IS NOT NULL AND i.n_stations >= 3 GROUP BY a.station_id, a.year
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY year) AS i FROM yearly
), stats AS (
  SELECT station_id, COUNT(*) AS n, AVG(x) AS m, stddev_samp(x) AS s FROM yearly GROUP BY station_id
  HAVING COUNT(*) >= 10 AND stddev_samp(x) >= 1e-9
), splits AS (
  SELECT c.station_id, c.n, b.i - 1 AS k, b.year AS break_year,
         AVG(r.x) FILTER (r.i < b.i) AS before, AVG(r.x) FILTER (r.i >= b.i) AS after, c.m, c.s
  FROM stats c JOIN ranked b USING (station_id) JOIN ranked r USING (station_id)
  WHERE b.i > 1 GROUP BY c.station_id, c.n, b.i, b.year, c.m, c.s
), tests AS (
  SELECT *, k * pow((before - m) / s, 2) + (n - k) * pow((after - m) / s, 2) AS statistic FROM splits
), breaks AS (
  SELECT station_id, n AS n_years, break_year, statistic, after - before AS shift FROM tests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY round(statistic, 9) DESC, k) = 1
)
SELECT a.station_id, a.year, a.month, a.mean, CASE WHEN a.year < b.break_year THEN b.shift ELSE 0.0 END AS adjustment,
       a.mean + CASE WHEN a.year < b.break_year THEN b.shift ELSE 0.0 END AS adjusted_mean
FROM anomalies a LEFT JOIN breaks b ON a.station_id = b.station_id AND b.statistic > 8.5
