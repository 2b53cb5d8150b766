-- Means of the values known on day 10 of the next month and of those known at last.
WITH dated AS (
  SELECT *, epoch_us(received_at) < epoch_us(date_trunc('month', obs_date) + INTERVAL 1 MONTH + INTERVAL 9 DAY) AS in_time FROM temperature_readings
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY station_id, obs_date, obs_time, in_time ORDER BY received_at DESC, (value IS NOT NULL) DESC, value DESC
  ) AS place FROM dated
), states AS (
  SELECT station_id, obs_date,
    MAX(CASE WHEN in_time AND NOT isnan(value) THEN value END) AS early,
    CASE WHEN bool_or(NOT in_time) THEN MAX(CASE WHEN NOT in_time AND NOT isnan(value) THEN value END)
         ELSE MAX(CASE WHEN NOT isnan(value) THEN value END) END AS late
  FROM ranked WHERE place = 1 GROUP BY station_id, obs_date, obs_time
)
SELECT station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month, AVG(early) AS published_mean, AVG(late) AS final_mean,
  COUNT(early) AS n_published, COUNT(late) AS n_final, COUNT(*) FILTER (early IS DISTINCT FROM late) AS n_changed
FROM states WHERE early IS NOT NULL OR late IS NOT NULL GROUP BY ALL
