-- Temperature statistics and precipitation totals per station and month.
WITH tv AS (
  SELECT station_id, obs_date, value FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT station_id, obs_date, CAST(MIN(value) AS DECIMAL(38,6)) + CAST(MAX(value) AS DECIMAL(38,6)) AS span2
  FROM tv GROUP BY 1, 2
), dm AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(SUM(span2) AS DOUBLE) / CAST(2 * COUNT(*) AS DOUBLE) AS temp_midrange_mean
  FROM d GROUP BY 1, 2, 3
), t AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         MIN(value) AS temp_min, MAX(value) AS temp_max,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS temp_mean,
         COUNT(*) AS temp_n
  FROM tv GROUP BY 1, 2, 3
), p AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS precip_total, COUNT(*) AS precip_n
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
)
SELECT COALESCE(t.station_id, p.station_id) AS station_id, COALESCE(t.year, p.year) AS year,
       COALESCE(t.month, p.month) AS month, t.temp_min, t.temp_max, t.temp_mean, dm.temp_midrange_mean,
       COALESCE(t.temp_n, 0) AS temp_n, p.precip_total, COALESCE(p.precip_n, 0) AS precip_n
FROM t JOIN dm USING (station_id, year, month)
FULL OUTER JOIN p ON t.station_id = p.station_id AND t.year = p.year AND t.month = p.month
