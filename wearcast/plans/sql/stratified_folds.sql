-- builds on: reading_history
SELECT asset_id, seq, label,
       (ntile(2) OVER (PARTITION BY label ORDER BY asset_id, seq) - 1)::INT AS fold
FROM reading_history
WHERE usable
