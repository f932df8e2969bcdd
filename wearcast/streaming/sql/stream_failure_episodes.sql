-- builds on: punctual_readings, failure_runs_of_punctual_readings
SELECT asset_id, start_seq, end_seq, n_readings, opened_at, closed_at
FROM (
  SELECT asset_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS n_readings,
         first(received_at ORDER BY seq) AS opened_at, last(next_seq ORDER BY seq) AS closer
  FROM failure_runs_of_punctual_readings
  GROUP BY asset_id, run
)
LEFT JOIN (SELECT DISTINCT asset_id, seq AS closer, received_at AS closed_at FROM punctual_readings)
  USING (asset_id, closer)
