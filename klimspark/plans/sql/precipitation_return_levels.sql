-- Gumbel levels from the moments of yearly maxima of daily totals.
WITH latest AS (
SELECT station_id, obs_date, obs_time, value, quality, received_at FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY station_id, obs_date, obs_time
    ORDER BY received_at DESC, (value IS NOT NULL) DESC, value DESC, (quality IS NOT NULL) DESC, quality DESC
  ) AS rn
  FROM precipitation_readings
) WHERE rn = 1
), daily AS (
  SELECT station_id, obs_date, SUM(CAST(value AS DECIMAL(38,6))) AS total FROM latest
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), yearly AS (
  SELECT station_id, year(obs_date) AS year, CAST(MAX(total) AS DOUBLE) AS most FROM daily GROUP BY ALL
), stats AS (
  SELECT station_id, COUNT(*) AS n_years, AVG(most) AS mean_max, stddev_samp(most) * sqrt(6) / pi() AS b
  FROM yearly GROUP BY station_id HAVING COUNT(*) >= 10
)
SELECT station_id, n_years, mean_max, mean_max - b * (0.5772156649 + ln(-ln(1 - 1 / 10.0))) AS level_10,
       mean_max - b * (0.5772156649 + ln(-ln(1 - 1 / 50.0))) AS level_50, mean_max - b * (0.5772156649 + ln(-ln(1 - 1 / 100.0))) AS level_100
FROM stats
