-- builds on: clean_readings
-- Each missing sensor value replaced by its machine's last one, or else by the fleet's median.
WITH each_value AS (
  SELECT asset_id, seq, unnest(sensors) AS raw, generate_subscripts(sensors, 1) AS place
  FROM clean_readings
), candidates AS (
  SELECT *,
         last_value(raw IGNORE NULLS) OVER (PARTITION BY asset_id, place ORDER BY seq) AS carried,
         median(raw) OVER (PARTITION BY place) AS typical
  FROM each_value
), repairs AS (
  SELECT asset_id, seq, list(coalesce(carried, typical) ORDER BY place) AS filled,
         (count(carried) - count(raw))::INT AS n_carried,
         (count(typical) - count(carried))::INT AS n_from_median
  FROM candidates
  GROUP BY asset_id, seq
)
SELECT asset_id, seq, read_at, received_at, preset_1, preset_2, fail,
       filled[1] AS temperature, filled[2] AS pressure, filled[3] AS vibration_axial,
       filled[4] AS vibration_radial, filled[5] AS flow_rate, filled[6] AS motor_current,
       n_carried, n_from_median
FROM clean_readings JOIN repairs USING (asset_id, seq)
