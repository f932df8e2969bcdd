-- builds on: fit_scaler
SELECT asset_id, seq, label, split,
       (sum_of_variables - means[1]) / scales[1] AS sum_of_variables,
       (sum_of_variables_ma - means[2]) / scales[2] AS sum_of_variables_ma,
       (n_equip_feats_abv_85_pct - means[3]) / scales[3] AS n_equip_feats_abv_85_pct,
       (max_value_among_feat - means[4]) / scales[4] AS max_value_among_feat,
       (sum_of_variables_std - means[5]) / scales[5] AS sum_of_variables_std,
       (diff_median_sum_of_variables_preset - means[6]) / scales[6]
         AS diff_median_sum_of_variables_preset,
       (diff_median_sum_of_variables - means[7]) / scales[7] AS diff_median_sum_of_variables
FROM (
  SELECT *,
         (SELECT list(mean ORDER BY position) FROM fit_scaler) AS means,
         (SELECT list(scale ORDER BY position) FROM fit_scaler) AS scales
  FROM model_inputs JOIN chronological_split USING (asset_id, seq, label)
)
