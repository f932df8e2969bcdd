-- builds on: newest_scores
SELECT asset_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS n_readings,
       max(probability) AS peak_probability,
       CASE WHEN max(label) = 1 THEN true WHEN count(label) = count(*) THEN false END AS confirmed
FROM (
  SELECT *, step - row_number() OVER (PARTITION BY asset_id ORDER BY seq) AS run
  FROM newest_scores
  WHERE pred = 1
)
GROUP BY asset_id, run
