-- builds on: reading_history
WITH spells AS (
  SELECT asset_id, count(*) AS spell_length, bool_or(next_fail IS TRUE) AS failed
  FROM (
    SELECT *, step - row_number() OVER (PARTITION BY asset_id ORDER BY seq) AS spell
    FROM reading_history
    WHERE NOT fail
  )
  GROUP BY asset_id, spell
), lengths AS (
  SELECT machine_kind AS kind, spell_length,
         (sum(count(*)) OVER (PARTITION BY machine_kind ORDER BY spell_length DESC))::BIGINT
           AS n_at_risk,
         count(*) FILTER (failed) AS n_failed, count(*) FILTER (NOT failed) AS n_censored
  FROM (
    SELECT spells.*, coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS machine_kind
    FROM spells LEFT JOIN assets USING (asset_id)
  )
  GROUP BY machine_kind, spell_length
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY kind ORDER BY spell_length) AS survival
FROM lengths
