-- builds on: valid_cases
SELECT classifier_id, target, pred, cell, count(case_id) AS n
FROM (
  SELECT classifier_id, unnest([0, 0, 1, 1]) AS target, unnest([0, 1, 0, 1]) AS pred,
         unnest(['True Negatives', 'False Positives', 'False Negatives', 'True Positives']) AS cell
  FROM (SELECT DISTINCT classifier_id FROM valid_cases)
)
LEFT JOIN valid_cases USING (classifier_id, target, pred)
GROUP BY ALL
