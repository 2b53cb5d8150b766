-- Runs of at least 7 days without a usable reading between two days with one, per station.
WITH d AS (
  SELECT DISTINCT station_id, obs_date FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
), p AS (
  SELECT station_id, obs_date, LAG(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS prev FROM d
)
SELECT station_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(obs_date - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev, obs_date) - 1 AS INTEGER) AS missing_days
FROM p WHERE date_diff('day', prev, obs_date) - 1 >= 7
