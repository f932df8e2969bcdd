-- builds on: newest_scores, newest_scores_of_corrected_readings
SELECT asset_id, seq,
       CASE WHEN earlier.inputs IS NULL THEN 'added' WHEN later.inputs IS NULL THEN 'removed'
            ELSE 'rescored' END AS change,
       earlier.probability AS old_probability, earlier.pred AS old_pred,
       later.probability AS new_probability, later.pred AS new_pred
FROM newest_scores AS earlier
FULL JOIN newest_scores_of_corrected_readings AS later USING (asset_id, seq)
WHERE len([i FOR i IN range(1, 8)
           IF abs(earlier.inputs[i] - later.inputs[i]) > 0.000001
              OR (earlier.inputs[i] IS NULL) <> (later.inputs[i] IS NULL)]) > 0
