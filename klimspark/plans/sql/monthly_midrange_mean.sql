-- Mean of daily midranges per station and month, 1960-2014, exact sums.
WITH d AS (
  SELECT station_id, obs_date,
         CAST(MIN(value) AS DECIMAL(38,6)) + CAST(MAX(value) AS DECIMAL(38,6)) AS span2
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY 1, 2
)
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station_id,
       CAST(SUM(span2) AS DOUBLE) / CAST(2 * COUNT(*) AS DOUBLE) AS mean
FROM d
GROUP BY 1, 2, 3
ORDER BY mean DESC, year, month, station_id
