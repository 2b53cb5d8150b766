-- Mean over reporting members of each member's monthly precipitation total, 1993-2016, rounded.
WITH m AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         SUM(CAST(value AS DECIMAL(38,6))) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
    AND station_id IN (SELECT station_id FROM regional_stations)
  GROUP BY 1, 2, 3
), r AS (
  SELECT year, month, CAST(SUM(total) * 1000000 AS BIGINT) AS u, CAST(COUNT(*) * 1000 AS BIGINT) AS den
  FROM m GROUP BY 1, 2
)
SELECT printf('%04d-%02d', year, month) AS year_month,
       CAST(sign(u) * ((2 * abs(u) + den) // (2 * den)) AS DOUBLE) / 1000e0 AS mean
FROM r
