-- builds on: clean_readings
-- Each reading with its label and the rolling features of its machine's series.
SELECT *,
       CASE WHEN count(diff_sum_of_variables) OVER four >= 2
            THEN sum(diff_sum_of_variables) OVER four END AS diff_acum_sum_of_variables,
       label IS NOT NULL AND max_value_among_feat IS NOT NULL AS usable
FROM (
  SELECT *,
         row_number() OVER series AS step,
         lag(fail) OVER series AS previous_fail,
         lead(fail) OVER series AS next_fail,
         lead(seq) OVER series AS next_seq,
         CASE WHEN fail THEN 1 ELSE next_fail::INT END AS label,
         sum_of_variables - lag(sum_of_variables) OVER series AS diff_sum_of_variables,
         CASE WHEN step > 1
              THEN avg(sum_of_variables) OVER (series ROWS 3 PRECEDING) END AS sum_of_variables_ma,
         stddev_samp(sum_of_variables) OVER (series ROWS 2 PRECEDING) AS sum_of_variables_std
  FROM clean_readings
  WINDOW series AS (PARTITION BY asset_id ORDER BY seq)
)
WINDOW four AS (PARTITION BY asset_id ORDER BY seq ROWS 3 PRECEDING)
