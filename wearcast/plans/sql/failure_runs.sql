-- builds on: reading_history
-- The failing readings; those of one machine with the same run number form an episode.
SELECT *, step - row_number() OVER (PARTITION BY asset_id ORDER BY seq) AS run
FROM reading_history
WHERE fail
