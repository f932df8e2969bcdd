-- The sensors of a fleet machine and their places in sensor order.
SELECT *
FROM (VALUES (1, 'temperature'), (2, 'pressure'), (3, 'vibration_axial'),
             (4, 'vibration_radial'), (5, 'flow_rate'), (6, 'motor_current'))
  AS names(place, sensor)
