WITH cleaned AS (
  SELECT seq, rpm, crew, preset_1, preset_2, fail,
         [CASE WHEN isfinite(value) THEN value END
          FOR value IN [casing_heat::DOUBLE, inlet_pressure, shaft_sway, torque]] AS sensors,
         coalesce(list_sum(sensors), 0) AS level
  FROM rig_readings
), measured AS (
  SELECT *,
         level - lag(level) OVER (ORDER BY seq) AS change,
         (SELECT median(level) FROM cleaned) AS overall,
         (SELECT [quantile_cont(sensors[1], 0.85), quantile_cont(sensors[2], 0.85),
                  quantile_cont(sensors[3], 0.85), quantile_cont(sensors[4], 0.85)]
          FROM cleaned) AS limits
  FROM cleaned
  LEFT JOIN (SELECT preset_1, preset_2, median(level) AS in_regime FROM cleaned GROUP BY ALL)
    USING (preset_1, preset_2)
)
SELECT seq, rpm, crew, fail::INT AS fail,
       CASE WHEN measured.fail THEN 1 ELSE (lead(measured.fail) OVER series)::INT END
         AS verge_of_failing,
       level AS sum_of_variables,
       change AS diff_sum_of_variables,
       CASE WHEN count(change) OVER four >= 2 THEN sum(change) OVER four END
         AS diff_acum_sum_of_variables,
       CASE WHEN count(*) OVER four >= 2 THEN avg(level) OVER four END AS sum_of_variables_ma,
       stddev_samp(level) OVER (series ROWS 2 PRECEDING) AS sum_of_variables_std,
       overall AS median_sum_of_variables,
       level - overall AS diff_median_sum_of_variables,
       in_regime AS median_sum_of_variables_preset,
       level - in_regime AS diff_median_sum_of_variables_preset,
       list_max(sensors) AS max_value_among_feat,
       list_stddev_pop(sensors) AS std_equip_features,
       len([i FOR i IN range(1, 5) IF sensors[i] >= limits[i]])::INT AS n_equip_feats_abv_85_pct
FROM measured
WINDOW series AS (ORDER BY seq), four AS (ORDER BY seq ROWS 3 PRECEDING)
