-- builds on: arrival_lateness
-- The readings that no higher seq of their machine arrived before.
SELECT * EXCLUDE (late) FROM readings JOIN arrival_lateness USING (asset_id, seq) WHERE NOT late
