-- Latest delivery per observation key; ties by highest value (null lowest, NaN highest), then quality.
SELECT station_id, obs_date, obs_time, value, quality, received_at FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY station_id, obs_date, obs_time
    ORDER BY received_at DESC, (value IS NOT NULL) DESC, value DESC, (quality IS NOT NULL) DESC, quality DESC
  ) AS rn
  FROM temperature_readings
) WHERE rn = 1
