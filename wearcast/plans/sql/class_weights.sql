-- builds on: reading_history
SELECT *, total_weight / nullif(sum(total_weight) OVER (PARTITION BY weight_0), 0) AS weight_share
FROM (
  SELECT weight_0, label, CASE label WHEN 0 THEN weight_0 ELSE 1 - weight_0 END AS weight, n,
         n * weight AS total_weight
  FROM (
    SELECT label, coalesce(size, 0) AS n, unnest([0, 0.25, 0.5, 0.75]::DOUBLE[]) AS weight_0
    FROM (VALUES (0), (1)) AS both_labels(label)
    LEFT JOIN (SELECT label, count(*) AS size FROM reading_history WHERE usable GROUP BY label)
      USING (label)
  )
)
