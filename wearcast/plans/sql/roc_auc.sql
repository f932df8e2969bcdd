-- builds on: score_steps
SELECT classifier_id, n_positive, n_negative,
       sum(negatives * (tp - positives / 2)) / nullif(n_positive * n_negative, 0) AS auc
FROM score_steps
GROUP BY classifier_id, n_positive, n_negative
