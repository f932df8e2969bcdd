-- builds on: score_steps
SELECT classifier_id, tp, fp, threshold, tp / (tp + fp) AS "precision", tp / n_positive AS recall,
       sum(tp / (tp + fp) * positives / n_positive) OVER (PARTITION BY classifier_id)
         AS average_precision
FROM score_steps
WHERE positives > 0
