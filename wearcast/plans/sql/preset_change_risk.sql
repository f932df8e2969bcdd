-- builds on: reading_history
SELECT earlier.preset_1 AS from_preset_1, earlier.preset_2 AS from_preset_2,
       later.preset_1 AS to_preset_1, later.preset_2 AS to_preset_2,
       count(*) AS n, count(*) FILTER (later.fail) AS n_onsets, n_onsets / n AS onset_rate
FROM reading_history AS earlier
JOIN clean_readings AS later ON later.asset_id = earlier.asset_id AND later.seq = earlier.next_seq
WHERE NOT earlier.fail AND later.fail IS NOT NULL
  AND earlier.preset_1 IS NOT NULL AND earlier.preset_2 IS NOT NULL
  AND later.preset_1 IS NOT NULL AND later.preset_2 IS NOT NULL
GROUP BY 1, 2, 3, 4
