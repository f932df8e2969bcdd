-- builds on: clean_readings
SELECT preset_1, preset_2, count(*) AS n, median(sum_of_variables) AS regime_median,
       (SELECT median(sum_of_variables) FROM clean_readings) AS global_median
FROM clean_readings
WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
GROUP BY preset_1, preset_2
