-- builds on: newest_scores, newest_scores_of_repaired_readings
SELECT repaired_readings.* EXCLUDE (read_at, received_at, preset_1, preset_2, fail),
       mended.probability, mended.pred, raw.pred AS raw_pred
FROM repaired_readings
JOIN newest_scores_of_repaired_readings AS mended USING (asset_id, seq)
JOIN newest_scores AS raw USING (asset_id, seq)
