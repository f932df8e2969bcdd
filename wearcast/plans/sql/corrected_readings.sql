-- builds on: merge_corrections
-- The corrected readings in the shape of the raw ones. Their arrival times are not known.
SELECT *, NULL::TIMESTAMPTZ AS received_at FROM merge_corrections
