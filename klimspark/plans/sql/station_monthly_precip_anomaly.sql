-- Monthly precipitation total against the station's 1961-1990 normal for that calendar month.
WITH m AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         SUM(CAST(value AS DECIMAL(38,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
), n AS (
  SELECT station_id, month, CAST(SUM(total) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS normal
  FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
)
SELECT m.station_id, m.year, m.month, CAST(m.total AS DOUBLE) AS total, n.normal,
       CAST(m.total AS DOUBLE) - n.normal AS anomaly,
       CASE WHEN n.normal > 0 THEN CAST(m.total AS DOUBLE) / n.normal END AS ratio
FROM m LEFT JOIN n ON m.station_id = n.station_id AND m.month = n.month
