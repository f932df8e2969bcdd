-- builds on: model_outcomes
SELECT model_id, n, tn, fp, fn, tp,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS fpr, f1, auc
FROM model_outcomes JOIN stored_models USING (model_id)
ORDER BY trained_at DESC, model_id DESC
LIMIT 1
