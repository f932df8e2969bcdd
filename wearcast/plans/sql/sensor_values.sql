-- builds on: reading_history, sensor_names
-- One row per reading and sensor; a missing value is null.
SELECT *
FROM (
  SELECT asset_id, seq, month, received_on, fail, label,
         unnest(sensors) AS value, generate_subscripts(sensors, 1) AS place
  FROM reading_history
)
JOIN sensor_names USING (place)
