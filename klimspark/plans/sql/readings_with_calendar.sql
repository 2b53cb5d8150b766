-- Readings with calendar parts, a yyyy-MM label and the second of day.
SELECT *, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(day(obs_date) AS INTEGER) AS day, strftime(obs_date, '%Y-%m') AS year_month,
       CAST(TRY_CAST(split_part(obs_time, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(obs_time, ':', 2) AS INTEGER) * 60
            + TRY_CAST(split_part(obs_time, ':', 3) AS INTEGER) AS INTEGER) AS obs_second
FROM temperature_readings
