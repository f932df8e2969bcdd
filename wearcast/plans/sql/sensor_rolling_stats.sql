-- builds on: sensor_values
SELECT asset_id, seq, sensor, value, diff,
       CASE WHEN count(diff) OVER four >= 2 THEN sum(diff) OVER four END AS rolling_sum,
       CASE WHEN count(value) OVER four >= 2 THEN avg(value) OVER four END AS rolling_mean,
       stddev_samp(value) OVER three AS rolling_std
FROM (
  SELECT *, value - lag(value) OVER (PARTITION BY asset_id, sensor ORDER BY seq) AS diff
  FROM sensor_values
)
WINDOW four AS (PARTITION BY asset_id, sensor ORDER BY seq ROWS 3 PRECEDING),
       three AS (PARTITION BY asset_id, sensor ORDER BY seq ROWS 2 PRECEDING)
