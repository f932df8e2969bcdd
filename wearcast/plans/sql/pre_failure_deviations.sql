-- builds on: reading_history, regime_medians
SELECT asset_id, seq, next_seq AS failure_seq, sum_of_variables, sum_of_variables_ma, regime_median,
       sum_of_variables - regime_median AS deviation
FROM reading_history LEFT JOIN regime_medians USING (preset_1, preset_2)
WHERE fail IS NOT TRUE AND next_fail
