-- Each station's latest usable reading of either kind.
WITH t AS (
  SELECT station_id, obs_date AS temp_date, obs_time AS temp_time, value AS temperature FROM temperature_readings
  WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_date DESC, obs_time DESC, received_at DESC, value DESC) = 1
), p AS (
  SELECT station_id, obs_date AS precip_date, obs_time AS precip_time, value AS precipitation FROM precipitation_readings
  WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_date DESC, obs_time DESC, received_at DESC, value DESC) = 1
)
SELECT * FROM t FULL JOIN p USING (station_id)
