-- builds on: newest_scores
SELECT asset_id, seq, model_id,
       inputs[1] AS sum_of_variables,
       inputs[2] AS sum_of_variables_ma,
       inputs[3] AS n_equip_feats_abv_85_pct,
       inputs[4] AS max_value_among_feat,
       inputs[5] AS sum_of_variables_std,
       inputs[6] AS diff_median_sum_of_variables_preset,
       inputs[7] AS diff_median_sum_of_variables,
       probability, pred
FROM newest_scores
