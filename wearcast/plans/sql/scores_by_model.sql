-- builds on: reading_history
-- Every reading as each stored model scores it.
WITH paired AS (
  SELECT *, unnest((SELECT list(model_id) FROM stored_models)) AS model_id FROM reading_history
), regimes AS (
  SELECT model_id, entry.preset_1, entry.preset_2, entry.median_sum AS in_regime
  FROM (SELECT model_id, unnest(regime_medians) AS entry FROM stored_models)
), assembled AS (
  SELECT * EXCLUDE (regime_medians),
         [sum_of_variables,
          coalesce(sum_of_variables_ma, -1),
          len([i FOR i IN range(1, 7) IF sensors[i] >= thresholds[i]]),
          max_value_among_feat,
          coalesce(sum_of_variables_std, -1),
          sum_of_variables - coalesce(in_regime, median_sum),
          sum_of_variables - median_sum] AS inputs
  FROM paired
  JOIN stored_models USING (model_id)
  LEFT JOIN regimes USING (model_id, preset_1, preset_2)
), weighted AS (
  SELECT *, [coefficients[i] * ((inputs[i] - means[i]) / scales[i]) FOR i IN range(1, 8)] AS parts
  FROM assembled
)
SELECT *,
       intercept + parts[1] + parts[2] + parts[3] + parts[4] + parts[5] + parts[6] + parts[7]
         AS log_odds,
       1 / (1 + exp(-log_odds)) AS probability,
       (probability > 0.5)::INT AS pred
FROM weighted
