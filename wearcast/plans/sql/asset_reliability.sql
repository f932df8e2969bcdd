-- builds on: reading_history
SELECT asset_id, site, count(seq) AS n_readings, count(*) FILTER (fail) AS n_failing,
       count(*) FILTER (fail AND previous_fail IS NOT TRUE) AS n_episodes,
       avg((NOT fail)::INT) AS availability,
       count(*) FILTER (NOT fail) / nullif(n_episodes, 0) AS readings_between_failures,
       n_failing / nullif(n_episodes, 0) AS mean_episode_length
FROM assets FULL JOIN reading_history USING (asset_id)
GROUP BY asset_id, site
