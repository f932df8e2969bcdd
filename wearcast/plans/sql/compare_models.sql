-- builds on: model_outcomes
SELECT model_id, tn, fp, fn, tp, f1, auc, n_disagree,
       row_number() OVER (ORDER BY coalesce(f1, 0) DESC, model_id) = 1 AS best
FROM model_outcomes
