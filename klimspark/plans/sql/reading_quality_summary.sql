-- Monthly counts of rows by quality flag and of missing values.
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE quality = 'G') AS n_checked,
       COUNT(*) FILTER (WHERE quality = 'Y') AS n_suspect,
       COUNT(*) FILTER (WHERE quality IS NULL OR quality NOT IN ('G', 'Y')) AS n_other_quality,
       COUNT(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing
FROM temperature_readings GROUP BY 1, 2
