-- builds on: clean_readings
SELECT window_start, preset_1, preset_2, count(*) AS n, count(*) FILTER (fail) AS n_failing,
       avg(sum_of_variables) AS mean_sum, max(sum_of_variables) AS max_sum
FROM (
  SELECT *, to_timestamp((floor(epoch(read_at) / 21600) - unnest(range(4))) * 21600) AS window_start
  FROM clean_readings
  WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
    AND epoch_us(received_at) - epoch_us(read_at) BETWEEN 0 AND 86400000000
)
GROUP BY ALL
