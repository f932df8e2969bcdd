-- The inputs of a failure model and their places in model order.
SELECT *
FROM (VALUES (1, 'sum_of_variables'), (2, 'sum_of_variables_ma'), (3, 'n_equip_feats_abv_85_pct'),
             (4, 'max_value_among_feat'), (5, 'sum_of_variables_std'),
             (6, 'diff_median_sum_of_variables_preset'), (7, 'diff_median_sum_of_variables'))
  AS names(position, feature)
