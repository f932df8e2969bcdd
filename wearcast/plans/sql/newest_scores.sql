-- builds on: scores_by_model
-- Every reading as the newest stored model scores it.
SELECT *
FROM scores_by_model
WHERE model_id = (
  SELECT model_id FROM stored_models ORDER BY trained_at DESC, model_id DESC LIMIT 1
)
