-- builds on: horizon_labels, regime_medians
SELECT least(steps_to_failure, 11)::INT AS steps_before, count(*) AS n,
       avg(sum_of_variables) AS mean_sum, avg(sum_of_variables_ma) AS mean_ma,
       avg(sum_of_variables_std) AS mean_std,
       avg(sum_of_variables - regime_median) AS mean_deviation
FROM reading_history
JOIN horizon_labels USING (asset_id, seq)
LEFT JOIN regime_medians USING (preset_1, preset_2)
WHERE steps_to_failure IS NOT NULL AND (fail AND previous_fail) IS NOT TRUE
GROUP BY ALL
