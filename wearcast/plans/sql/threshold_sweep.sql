-- builds on: valid_cases
SELECT *,
       f1 IS NOT NULL AND row_number() OVER (
         PARTITION BY classifier_id ORDER BY f1 DESC NULLS LAST, cut_percent
       ) = 1 AS best
FROM (
  SELECT classifier_id, cut_percent,
         count(*) FILTER (target = 0 AND prob_pos <= cut_percent / 100) AS tn,
         count(*) FILTER (target = 0 AND prob_pos > cut_percent / 100) AS fp,
         count(*) FILTER (target = 1 AND prob_pos <= cut_percent / 100) AS fn,
         count(*) FILTER (target = 1 AND prob_pos > cut_percent / 100) AS tp,
         2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1
  FROM (SELECT *, unnest(range(101))::INT AS cut_percent FROM valid_cases)
  GROUP BY classifier_id, cut_percent
)
