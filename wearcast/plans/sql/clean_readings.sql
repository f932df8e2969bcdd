-- One row per reading, with missing sensor values as null and the statistics of its own sensors.
SELECT *,
       [temperature, pressure, vibration_axial, vibration_radial, flow_rate, motor_current]
         AS sensors,
       coalesce(temperature, 0) + coalesce(pressure, 0) + coalesce(vibration_axial, 0)
         + coalesce(vibration_radial, 0) + coalesce(flow_rate, 0) + coalesce(motor_current, 0)
         AS sum_of_variables,
       list_max(sensors) AS max_value_among_feat,
       make_timestamp(epoch_us(received_at))::DATE AS received_on,
       date_trunc('month', received_on)::DATE AS month
FROM (
  SELECT DISTINCT ON (asset_id, seq)
         asset_id, seq, read_at, received_at, preset_1, preset_2, fail,
         CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
         CASE WHEN isfinite(pressure) THEN pressure END AS pressure,
         CASE WHEN isfinite(vibration_axial) THEN vibration_axial END AS vibration_axial,
         CASE WHEN isfinite(vibration_radial) THEN vibration_radial END AS vibration_radial,
         CASE WHEN isfinite(flow_rate) THEN flow_rate END AS flow_rate,
         CASE WHEN isfinite(motor_current) THEN motor_current END AS motor_current
  FROM readings
)
