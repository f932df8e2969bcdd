-- builds on: sensor_values
SELECT asset_id, seq,
       sum_of_variables - overall AS diff_median_sum_of_variables,
       sum_of_variables - in_regime AS diff_median_sum_of_variables_preset,
       n_high AS n_equip_feats_abv_85_pct
FROM clean_readings
JOIN (SELECT asset_id, median(sum_of_variables) AS overall FROM clean_readings GROUP BY ALL)
  USING (asset_id)
LEFT JOIN (
  SELECT asset_id, preset_1, preset_2, median(sum_of_variables) AS in_regime
  FROM clean_readings GROUP BY ALL
) USING (asset_id, preset_1, preset_2)
JOIN (
  SELECT asset_id, seq, (count(*) FILTER (value >= threshold))::INT AS n_high
  FROM sensor_values
  JOIN (
    SELECT asset_id, sensor, quantile_cont(value, 0.85) AS threshold FROM sensor_values GROUP BY ALL
  ) USING (asset_id, sensor)
  GROUP BY asset_id, seq
) USING (asset_id, seq)
