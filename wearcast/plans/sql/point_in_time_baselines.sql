-- builds on: sensor_values
WITH months AS (
  SELECT DISTINCT month FROM clean_readings
), history AS (
  SELECT months.month, preset_1, preset_2, sum_of_variables
  FROM months JOIN clean_readings AS earlier ON earlier.month < months.month
), limits AS (
  SELECT months.month, sensor, quantile_cont(value, 0.85) AS threshold
  FROM months JOIN sensor_values AS earlier ON earlier.month < months.month
  GROUP BY ALL
)
SELECT asset_id, seq, month,
       sum_of_variables - overall AS diff_median_sum_of_variables,
       sum_of_variables - coalesce(in_regime, overall) AS diff_median_sum_of_variables_preset,
       CASE WHEN overall IS NOT NULL THEN n_high END AS n_equip_feats_abv_85_pct
FROM clean_readings
LEFT JOIN (SELECT month, median(sum_of_variables) AS overall FROM history GROUP BY ALL)
  USING (month)
LEFT JOIN (
  SELECT month, preset_1, preset_2, median(sum_of_variables) AS in_regime FROM history GROUP BY ALL
) USING (month, preset_1, preset_2)
JOIN (
  SELECT asset_id, seq, (count(*) FILTER (value >= threshold))::INT AS n_high
  FROM sensor_values LEFT JOIN limits USING (month, sensor)
  GROUP BY asset_id, seq
) USING (asset_id, seq)
