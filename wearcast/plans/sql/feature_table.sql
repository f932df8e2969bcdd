-- builds on: reading_history, sensor_quantiles
SELECT asset_id, seq, fail::INT AS fail, label AS verge_of_failing, sum_of_variables,
       diff_sum_of_variables, diff_acum_sum_of_variables, sum_of_variables_ma, sum_of_variables_std,
       overall AS median_sum_of_variables,
       sum_of_variables - overall AS diff_median_sum_of_variables,
       in_regime AS median_sum_of_variables_preset,
       sum_of_variables - in_regime AS diff_median_sum_of_variables_preset,
       max_value_among_feat,
       list_stddev_pop(sensors) AS std_equip_features,
       flag_temperature::INT + flag_pressure::INT + flag_vibration_axial::INT
         + flag_vibration_radial::INT + flag_flow_rate::INT + flag_motor_current::INT
         AS n_equip_feats_abv_85_pct,
       flag_temperature, flag_pressure, flag_vibration_axial, flag_vibration_radial, flag_flow_rate,
       flag_motor_current
FROM (
  SELECT *,
         coalesce(temperature >= limits[1], false) AS flag_temperature,
         coalesce(pressure >= limits[2], false) AS flag_pressure,
         coalesce(vibration_axial >= limits[3], false) AS flag_vibration_axial,
         coalesce(vibration_radial >= limits[4], false) AS flag_vibration_radial,
         coalesce(flow_rate >= limits[5], false) AS flag_flow_rate,
         coalesce(motor_current >= limits[6], false) AS flag_motor_current
  FROM (
    SELECT *,
           (SELECT median(sum_of_variables) FROM clean_readings) AS overall,
           (SELECT list(threshold ORDER BY place)
            FROM sensor_quantiles JOIN sensor_names USING (sensor)) AS limits
    FROM reading_history
  )
)
LEFT JOIN (
  SELECT preset_1, preset_2, median(sum_of_variables) AS in_regime FROM clean_readings GROUP BY ALL
) USING (preset_1, preset_2)
