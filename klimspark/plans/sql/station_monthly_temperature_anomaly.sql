-- Monthly mean minus the station's 1961-1990 normal for that calendar month.
WITH m AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
), n AS (
  SELECT station_id, month, AVG(mean) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
)
SELECT m.station_id, m.year, m.month, m.mean, n.normal, m.mean - n.normal AS anomaly
FROM m LEFT JOIN n ON m.station_id = n.station_id AND m.month = n.month
