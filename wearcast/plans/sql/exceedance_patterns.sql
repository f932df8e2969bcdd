-- builds on: sensor_quantiles
SELECT pattern, n_high, count(*) AS n, count(*) FILTER (label = 1) AS n_positive,
       n_positive / count(*) AS positive_rate
FROM (
  SELECT label,
         coalesce(string_agg(sensor, ',' ORDER BY place) FILTER (value >= threshold), 'none')
           AS pattern,
         (count(*) FILTER (value >= threshold))::INT AS n_high
  FROM sensor_values JOIN sensor_quantiles USING (sensor)
  WHERE label IS NOT NULL
  GROUP BY asset_id, seq, label
)
GROUP BY pattern, n_high
