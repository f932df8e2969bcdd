-- builds on: sensor_values
SELECT asset_id, sensor, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS n_readings, value
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY asset_id, sensor ORDER BY seq)
           - row_number() OVER (PARTITION BY asset_id, sensor, value ORDER BY seq) AS run
  FROM sensor_values
)
WHERE value IS NOT NULL
GROUP BY asset_id, sensor, value, run
HAVING count(*) >= 4
