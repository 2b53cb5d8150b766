-- Days with data and usable readings per station and year, inside all measuring periods or not.
WITH y AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, COUNT(DISTINCT obs_date) AS days_with_data,
         COUNT(*) AS n_readings, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
), s AS (
  SELECT station_id, MAX(measuring_from) AS from_date, MIN(measuring_to) AS to_date FROM stations GROUP BY 1
)
SELECT y.station_id, y.year, y.days_with_data, y.n_readings,
       CASE WHEN s.station_id IS NULL THEN NULL
            ELSE y.first_date >= s.from_date AND (s.to_date IS NULL OR y.last_date <= s.to_date) END AS in_period
FROM y LEFT JOIN s ON y.station_id = s.station_id
