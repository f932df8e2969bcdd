-- builds on: valid_cases
WITH ranges AS (
  SELECT classifier_id, target, count(*) AS size,
         CASE WHEN min(prob_pos) = max(prob_pos) THEN 0.5 ELSE 0 END AS margin,
         min(prob_pos) - margin AS low, max(prob_pos) + margin AS high, (high - low) / 25 AS width
  FROM valid_cases
  GROUP BY classifier_id, target
), bins AS (
  SELECT *, low + bin * width AS bin_low,
         CASE bin WHEN 24 THEN high ELSE low + (bin + 1) * width END AS bin_high
  FROM (SELECT *, unnest(range(25))::INT AS bin FROM ranges)
)
SELECT bins.classifier_id, bins.target, bin, bin_low, bin_high, count(case_id) AS n,
       n / (size * width) AS density
FROM bins
LEFT JOIN valid_cases AS cases
  ON cases.classifier_id = bins.classifier_id AND cases.target = bins.target
 AND prob_pos >= bin_low AND prob_pos < CASE bin WHEN 24 THEN 2 ELSE bin_high END
GROUP BY bins.classifier_id, bins.target, bin, bin_low, bin_high, size, width
