-- builds on: feature_table
SELECT asset_id, seq, sum_of_variables,
       coalesce(sum_of_variables_ma, -1) AS sum_of_variables_ma,
       n_equip_feats_abv_85_pct::DOUBLE AS n_equip_feats_abv_85_pct,
       max_value_among_feat,
       coalesce(sum_of_variables_std, -1) AS sum_of_variables_std,
       coalesce(diff_median_sum_of_variables_preset, diff_median_sum_of_variables)
         AS diff_median_sum_of_variables_preset,
       diff_median_sum_of_variables,
       verge_of_failing AS label
FROM feature_table
WHERE verge_of_failing IS NOT NULL AND max_value_among_feat IS NOT NULL
