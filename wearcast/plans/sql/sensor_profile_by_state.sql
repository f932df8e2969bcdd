-- builds on: sensor_values
SELECT sensor,
       CASE WHEN fail THEN 'failing' WHEN label = 1 THEN 'verge' WHEN label = 0 THEN 'healthy'
            ELSE 'unknown' END AS state,
       count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, median(value) AS median,
       quantile_cont(value, 0.85) AS p85
FROM sensor_values
WHERE value IS NOT NULL
GROUP BY ALL
