-- builds on: valid_cases
SELECT classifier_id, scored_on AS day,
       count(*) FILTER (target = 0 AND pred = 0) AS tn,
       count(*) FILTER (target = 0 AND pred = 1) AS fp,
       count(*) FILTER (target = 1 AND pred = 0) AS fn,
       count(*) FILTER (target = 1 AND pred = 1) AS tp,
       2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1
FROM valid_cases
GROUP BY classifier_id, scored_on
