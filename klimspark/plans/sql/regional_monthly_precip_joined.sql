-- Regional mean monthly precipitation where each region-list row of a station counts.
WITH m AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         SUM(CAST(value AS DECIMAL(38,6))) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
  GROUP BY 1, 2, 3
)
SELECT year, month, CAST(SUM(total) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean
FROM m JOIN regional_stations r USING (station_id)
GROUP BY 1, 2
ORDER BY year DESC, month DESC
