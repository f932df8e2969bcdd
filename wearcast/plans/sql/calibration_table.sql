-- builds on: valid_cases
SELECT classifier_id, least(floor(10 * prob_pos), 9)::INT AS band, count(*) AS n,
       avg(prob_pos) AS mean_score, avg(target) AS failure_rate,
       avg((prob_pos - target) ** 2) AS brier
FROM valid_cases
GROUP BY ALL
