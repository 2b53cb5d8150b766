-- Readings more than five median deviations from the station's median for the calendar month.
WITH rows AS (
  SELECT *, month(obs_date) AS m FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
), typical AS (
  SELECT station_id, m, quantile_cont(value, 0.5) AS typical FROM rows GROUP BY ALL HAVING COUNT(*) >= 30
), spread AS (
  SELECT station_id, m, typical, quantile_cont(abs(value - typical), 0.5) AS spread FROM rows JOIN typical USING (station_id, m) GROUP BY ALL
)
SELECT station_id, obs_date, obs_time, value, quality, received_at, typical, spread FROM rows JOIN spread USING (station_id, m)
WHERE round(abs(value - typical), 3) > round(5 * spread, 3)
