-- builds on: scores_by_model
SELECT asset_id, seq, run_date, model_id, probability, pred
FROM (
  SELECT asset_id, seq, received_on AS run_date, model_id
  FROM clean_readings
  ASOF LEFT JOIN (SELECT trained_at, max(model_id) AS model_id FROM stored_models GROUP BY ALL)
    ON received_at >= trained_at
)
LEFT JOIN scores_by_model USING (asset_id, seq, model_id)
