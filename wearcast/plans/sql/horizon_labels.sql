-- builds on: reading_history
SELECT asset_id, seq,
       min(seq) FILTER (fail) OVER onward AS failure_seq,
       min(step) FILTER (fail) OVER onward - step AS steps_to_failure,
       max(step) OVER onward - step AS steps_to_end
FROM reading_history
WINDOW onward AS (PARTITION BY asset_id ORDER BY seq DESC)
