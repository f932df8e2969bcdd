-- builds on: reading_history
SELECT asset_id, seq, label, CASE WHEN fail THEN seq ELSE next_seq END AS decided_by_seq
FROM reading_history
WHERE label IS NOT NULL
