-- builds on: sensor_values
SELECT sensor, count(value) AS n, any_value(threshold) AS threshold,
       count(*) FILTER (value >= threshold) AS n_flagged
FROM sensor_names
LEFT JOIN sensor_values USING (sensor)
LEFT JOIN (
  SELECT sensor, quantile_cont(value, 0.85) AS threshold FROM sensor_values GROUP BY sensor
) USING (sensor)
GROUP BY sensor
