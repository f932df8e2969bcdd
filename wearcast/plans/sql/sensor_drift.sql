-- builds on: sensor_values
WITH present AS (
  SELECT sensor, month, value, min(month) OVER (PARTITION BY sensor) AS base
  FROM sensor_values
  WHERE value IS NOT NULL
), deciles AS (
  SELECT sensor, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
  FROM present
  WHERE month = base
  GROUP BY sensor
), shares AS (
  SELECT sensor, month, bin, count(*) AS n,
         (count(*) FILTER (own_bin = bin) + 0.5) / (n + 5) AS share
  FROM (
    SELECT sensor, month, own_bin, unnest(range(10)) AS bin
    FROM (
      SELECT sensor, month, len([cut FOR cut IN cuts IF cut <= value]) AS own_bin
      FROM present JOIN deciles USING (sensor)
    )
  )
  GROUP BY sensor, month, bin
)
SELECT sensor, month, n, sum((share - base_share) * ln(share / base_share)) AS psi
FROM (
  SELECT *, first(share) OVER (PARTITION BY sensor, bin ORDER BY month) AS base_share FROM shares
)
GROUP BY sensor, month, n
