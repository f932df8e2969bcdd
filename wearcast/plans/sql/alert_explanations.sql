-- builds on: newest_scores, sensor_names, input_names
SELECT asset_id, seq, log_odds, feature AS top_input, list_max(parts) AS top_contribution,
       coalesce(
         array_to_string([names[i] FOR i IN range(1, 7) IF sensors[i] >= thresholds[i]], ','), ''
       ) AS high_sensors
FROM (SELECT *, (SELECT list(sensor ORDER BY place) FROM sensor_names) AS names FROM newest_scores)
JOIN input_names ON position = list_position(parts, list_max(parts))
WHERE pred = 1
