-- builds on: clean_readings
WITH model AS (
  SELECT * FROM stored_models ORDER BY trained_at DESC, model_id DESC LIMIT 1
), observed AS (
  SELECT month, preset_1, preset_2, count(*) AS n, median(sum_of_variables) AS observed_median,
         (SELECT median_sum FROM model) AS overall
  FROM clean_readings
  WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
  GROUP BY month, preset_1, preset_2
)
SELECT month, preset_1, preset_2, n, observed_median, median_sum IS NULL AS unseen,
       coalesce(median_sum, overall) AS stored_median, observed_median - stored_median AS shift
FROM observed
LEFT JOIN (SELECT unnest(regime_medians, recursive := true) FROM model) USING (preset_1, preset_2)
