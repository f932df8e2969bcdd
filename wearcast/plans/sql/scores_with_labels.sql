-- builds on: newest_scores
SELECT asset_id, seq, label AS target, probability, pred
FROM newest_scores
WHERE usable
