-- builds on: newest_scores
-- Each stored model's counts and AUC on the usable readings. The AUC comes from mid-ranks.
SELECT model_id,
       count(label) AS n,
       count(*) FILTER (label = 0 AND pred = 0) AS tn,
       count(*) FILTER (label = 0 AND pred = 1) AS fp,
       count(*) FILTER (label = 1 AND pred = 0) AS fn,
       count(*) FILTER (label = 1 AND pred = 1) AS tp,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1,
       (avg(mid_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS auc,
       count(*) FILTER (pred <> newest_pred) AS n_disagree
FROM stored_models
LEFT JOIN (
  SELECT model_id, label, pred, newest_pred,
         (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
  FROM scores_by_model
  JOIN (SELECT asset_id, seq, pred AS newest_pred FROM newest_scores) USING (asset_id, seq)
  WHERE usable
  WINDOW rising AS (PARTITION BY model_id ORDER BY probability)
) USING (model_id)
GROUP BY model_id
