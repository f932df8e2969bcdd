-- builds on: clean_readings
SELECT level, preset_1, preset_2, count(*) AS n, count(*) FILTER (fail) AS n_failing,
       n_failing / n AS failure_rate,
       failure_rate / (SELECT nullif(avg(fail::INT), 0) FROM clean_readings) AS lift
FROM (
  SELECT 'pair' AS level, preset_1, preset_2, fail
  FROM clean_readings WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
  UNION ALL SELECT 'preset_1', preset_1, NULL, fail FROM clean_readings WHERE preset_1 IS NOT NULL
  UNION ALL SELECT 'preset_2', NULL, preset_2, fail FROM clean_readings WHERE preset_2 IS NOT NULL
  UNION ALL SELECT 'all', NULL, NULL, fail FROM clean_readings
)
WHERE fail IS NOT NULL
GROUP BY level, preset_1, preset_2
