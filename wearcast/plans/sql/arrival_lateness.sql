-- Whether a higher seq of the same machine arrived strictly before each reading.
SELECT asset_id, seq,
       min(received_at) OVER (PARTITION BY asset_id ORDER BY seq DESC) < received_at AS late
FROM (SELECT DISTINCT asset_id, seq, received_at FROM readings)
