-- builds on: reading_history, arrival_lateness
SELECT asset_id, n_rows, count(*) AS n_readings,
       sum(6 - list_count(sensors))::BIGINT AS n_missing_values,
       count(*) FILTER (list_count(sensors) = 0) AS n_no_sensor,
       count(*) FILTER (preset_1 IS NULL OR preset_2 IS NULL) AS n_no_preset,
       count(*) FILTER (fail IS NULL) AS n_no_fail,
       count(*) FILTER (next_seq - 1 > seq) AS n_gaps,
       count(*) FILTER (late) AS n_late
FROM reading_history
JOIN arrival_lateness USING (asset_id, seq)
JOIN (SELECT asset_id, count(*) AS n_rows FROM readings GROUP BY ALL) USING (asset_id)
GROUP BY asset_id, n_rows
