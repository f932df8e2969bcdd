-- builds on: valid_cases
WITH segmented AS (
  SELECT classifier_id, coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS kind,
         date_trunc('month', scored_on)::DATE AS month, prob_pos, target, pred
  FROM valid_cases LEFT JOIN assets USING (asset_id)
), ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
  FROM segmented
  WINDOW rising AS (PARTITION BY classifier_id, kind, month ORDER BY prob_pos)
)
SELECT classifier_id, kind, month, count(*) AS n,
       sum(target * pred) / nullif(sum(pred), 0) AS "precision",
       sum(target * pred) / nullif(sum(target), 0) AS recall,
       2 * nullif(sum(target * pred), 0) / sum(target + pred) AS f1,
       (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2)
         / nullif(n - sum(target), 0) AS auc
FROM ranked
GROUP BY classifier_id, kind, month
