-- Every full hour between successive readings at most 12 hours apart, on the line between them (seconds count from 1900).
WITH points AS (
  SELECT station_id, epoch(obs_date)::BIGINT + 2208988800 + split_part(obs_time, ':', 1)::INT * 3600 + split_part(obs_time, ':', 2)::INT * 60
         + split_part(obs_time, ':', 3)::INT AS instant, value, received_at
  FROM temperature_readings WHERE value IS NOT NULL AND NOT isnan(value)
), own AS (
  SELECT station_id, instant, value FROM points
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id, instant ORDER BY received_at DESC, value DESC) = 1
), gaps AS (
  SELECT *, LEAD(instant) OVER w AS next_at, LEAD(value) OVER w AS next_value FROM own WINDOW w AS (PARTITION BY station_id ORDER BY instant)
), hours AS (
  SELECT station_id, instant AS hour_at, value, FALSE AS filled FROM own WHERE instant % 3600 = 0
  UNION ALL
  SELECT station_id, h AS hour_at, value + (next_value - value) * (h - instant) / (next_at - instant) AS value, TRUE AS filled
  FROM (SELECT *, unnest(range((instant // 3600 + 1) * 3600, next_at, 3600)) AS h FROM gaps WHERE next_at - instant <= 43200)
)
SELECT station_id, CAST(make_timestamp((hour_at - 2208988800) * 1000000) AS DATE) AS obs_date, CAST(hour_at % 86400 // 3600 AS INTEGER) AS obs_hour, value, filled FROM hours
