-- Yearly precipitation indices per station from exact daily totals of the usable readings.
WITH d AS (
  SELECT station_id, obs_date, SUM(CAST(value AS DECIMAL(38,6))) AS total FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       COUNT(*) AS days_with_data,
       COUNT(*) FILTER (WHERE total >= 1) AS wet_days,
       COUNT(*) FILTER (WHERE total >= 10) AS heavy_days,
       CAST(MAX(total) AS DOUBLE) AS max_daily_total,
       CAST(COALESCE(SUM(total) FILTER (WHERE total >= 1), 0) AS DOUBLE) AS wet_day_total,
       CASE WHEN COUNT(*) FILTER (WHERE total >= 1) > 0
            THEN CAST(SUM(total) FILTER (WHERE total >= 1) AS DOUBLE) / COUNT(*) FILTER (WHERE total >= 1) END
         AS wet_day_intensity
FROM d GROUP BY 1, 2
