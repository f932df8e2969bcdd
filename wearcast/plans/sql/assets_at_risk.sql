-- builds on: newest_scores
WITH latest AS (
  SELECT coalesce(site, 'unknown') AS site, asset_id, seq, probability, pred
  FROM newest_scores LEFT JOIN assets USING (asset_id)
  WHERE probability IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY asset_id)
)
SELECT site,
       (row_number() OVER (PARTITION BY site ORDER BY probability DESC, asset_id))::INT
         AS risk_rank,
       asset_id, seq, probability, pred
FROM latest
QUALIFY risk_rank <= 10
