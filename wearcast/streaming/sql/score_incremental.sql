-- builds on: arrival_lateness, newest_scores_of_punctual_readings
SELECT asset_id, seq, late, probability, pred
FROM arrival_lateness LEFT JOIN newest_scores_of_punctual_readings USING (asset_id, seq)
