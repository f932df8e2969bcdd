-- builds on: valid_cases
SELECT classifier_id, n, n_ignored,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1,
       fp / nullif(fp + tn, 0) AS fpr, (tp + tn) / nullif(n, 0) AS accuracy
FROM (
  SELECT classifier_id, count(pred) AS n, count(*) - count(pred) AS n_ignored,
         count(*) FILTER (target = 0 AND pred = 0) AS tn,
         count(*) FILTER (target = 0 AND pred = 1) AS fp,
         count(*) FILTER (target = 1 AND pred = 0) AS fn,
         count(*) FILTER (target = 1 AND pred = 1) AS tp
  FROM (SELECT DISTINCT classifier_id, case_id FROM scored_cases)
  LEFT JOIN valid_cases USING (classifier_id, case_id)
  GROUP BY classifier_id
)
