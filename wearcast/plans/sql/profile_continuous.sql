SELECT sensor, count(value) AS n_present,
       (SELECT count(*) FROM rig_readings) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_samp(value) AS std, median(value) AS median
FROM (VALUES ('casing_heat'), ('inlet_pressure'), ('shaft_sway'), ('torque')) AS names(sensor)
LEFT JOIN (
  SELECT *
  FROM (
    UNPIVOT (
      SELECT casing_heat::DOUBLE AS casing_heat, inlet_pressure, shaft_sway, torque
      FROM rig_readings
    ) ON COLUMNS(*) INTO NAME sensor VALUE value
  )
  WHERE isfinite(value)
) USING (sensor)
GROUP BY sensor
