-- builds on: model_inputs, chronological_split, input_names
SELECT feature, position, count(value) AS n, avg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM input_names
LEFT JOIN (
  UNPIVOT (
    SELECT * EXCLUDE (asset_id, seq, label, split)
    FROM model_inputs JOIN chronological_split USING (asset_id, seq, label)
    WHERE split = 'train'
  ) ON COLUMNS(*) INTO NAME feature VALUE value
) USING (feature)
GROUP BY feature, position
