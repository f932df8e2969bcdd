-- builds on: failure_runs
SELECT asset_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS n_readings,
       first(read_at ORDER BY seq) AS started_at,
       first(preset_1 ORDER BY seq) AS preset_1,
       first(preset_2 ORDER BY seq) AS preset_2,
       max(sum_of_variables) AS peak_sum,
       bool_or(next_seq IS NULL) AS ongoing
FROM failure_runs
GROUP BY asset_id, run
