-- builds on: valid_cases
-- For each distinct score, the cases of either class at it, from it upwards, and in all.
SELECT *,
       (sum(positives) OVER falling)::BIGINT AS tp,
       (sum(negatives) OVER falling)::BIGINT AS fp,
       (sum(positives) OVER whole)::BIGINT AS n_positive,
       (sum(negatives) OVER whole)::BIGINT AS n_negative
FROM (
  SELECT classifier_id, prob_pos AS threshold,
         count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives
  FROM valid_cases
  GROUP BY ALL
)
WINDOW whole AS (PARTITION BY classifier_id),
       falling AS (PARTITION BY classifier_id ORDER BY threshold DESC)
