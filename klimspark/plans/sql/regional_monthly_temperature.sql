-- Mean over reporting members of each member's monthly mean temperature, 1993-2016.
WITH m AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean
  FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
    AND station_id IN (SELECT station_id FROM regional_stations)
  GROUP BY 1, 2, 3
)
SELECT year, month, AVG(mean) AS mean, COUNT(*) AS n_stations FROM m GROUP BY 1, 2
