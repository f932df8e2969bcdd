-- builds on: reading_history
SELECT asset_id, seq, label,
       CASE WHEN row_number() OVER (ORDER BY received_at DESC, asset_id DESC, seq DESC)
                   <= (count(*) OVER () + 4) // 5
            THEN 'test' ELSE 'train' END AS split
FROM reading_history
WHERE usable
