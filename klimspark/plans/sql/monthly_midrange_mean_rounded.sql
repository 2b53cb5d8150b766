-- Monthly mean of daily midranges rounded to 3 decimals, halves away from zero.
WITH d AS (
  SELECT station_id, obs_date,
         CAST(MIN(value) AS DECIMAL(38,6)) + CAST(MAX(value) AS DECIMAL(38,6)) AS span2
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY 1, 2
), m AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station_id,
         CAST(SUM(span2) * 1000000 AS BIGINT) AS u, CAST(2 * COUNT(*) * 1000 AS BIGINT) AS den
  FROM d GROUP BY 1, 2, 3
)
SELECT year, month, station_id,
       CAST(sign(u) * ((2 * abs(u) + den) // (2 * den)) AS DOUBLE) / 1000e0 AS mean
FROM m
ORDER BY year DESC, month DESC, station_id DESC
