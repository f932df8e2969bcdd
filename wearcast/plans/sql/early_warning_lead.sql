-- builds on: newest_scores, failure_runs
WITH breaks AS (
  SELECT asset_id, seq, pred,
         coalesce(max(step) FILTER (fail OR pred IS DISTINCT FROM 1) OVER earlier, 0) AS last_break
  FROM newest_scores
  WINDOW earlier AS (
    PARTITION BY asset_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )
)
SELECT asset_id, min(seq) AS start_seq, min(step) - 1 - min(last_break) AS lead_readings,
       CASE WHEN lead_readings > 0 THEN 'warned' WHEN max(pred) = 1 THEN 'detected'
            ELSE 'missed' END AS outcome
FROM failure_runs JOIN breaks USING (asset_id, seq)
GROUP BY asset_id, run
