-- Rows and usable values per station and month.
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values
FROM temperature_readings GROUP BY 1, 2, 3
