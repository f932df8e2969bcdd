-- builds on: model_inputs, input_names
WITH variables AS (
  SELECT * FROM input_names UNION ALL SELECT 8, 'label'
), observed AS (
  UNPIVOT (SELECT * REPLACE (label::DOUBLE AS label) FROM model_inputs)
  ON COLUMNS(* EXCLUDE (asset_id, seq)) INTO NAME feature VALUE value
)
SELECT a.feature AS variable_a, b.feature AS variable_b, count(x.value) AS n,
       CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS correlation
FROM variables AS a
JOIN variables AS b ON a.position < b.position
LEFT JOIN observed AS x ON x.feature = a.feature
LEFT JOIN observed AS y ON y.feature = b.feature AND y.asset_id = x.asset_id AND y.seq = x.seq
GROUP BY a.feature, b.feature
