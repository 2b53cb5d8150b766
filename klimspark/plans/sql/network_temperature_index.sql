-- Area-weighted monthly anomaly of the network.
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
)
SELECT year, month, anomaly, n_cells, n_stations FROM network
