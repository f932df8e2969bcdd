-- builds on: newest_scores
SELECT asset_id, seq AS last_seq, received_at AS last_received_at, probability, pred,
       max(seq) FILTER (fail) OVER (PARTITION BY asset_id) AS last_failure_seq
FROM newest_scores
QUALIFY next_seq IS NULL
