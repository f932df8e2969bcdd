-- builds on: score_steps
SELECT classifier_id, fp, tp, threshold,
       fp / nullif(n_negative, 0) AS fpr, tp / nullif(n_positive, 0) AS tpr
FROM (
  SELECT classifier_id, fp, tp, threshold, n_positive, n_negative
  FROM score_steps
  WINDOW falling AS (PARTITION BY classifier_id ORDER BY threshold DESC)
  QUALIFY row_number() OVER falling = 1
       OR lead(positives) OVER falling IS DISTINCT FROM positives
       OR lead(negatives) OVER falling IS DISTINCT FROM negatives
  UNION ALL
  SELECT DISTINCT classifier_id, 0, 0, NULL, n_positive, n_negative FROM score_steps
)
