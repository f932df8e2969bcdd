SELECT asset_id, seq, read_at, preset_1, preset_2, temperature, pressure, vibration_axial,
       vibration_radial, flow_rate, motor_current, fail, note, correction_id
FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM reading_corrections)
QUALIFY row_number() OVER (
          PARTITION BY asset_id, seq ORDER BY issued_at DESC NULLS LAST, correction_id DESC
        ) = 1
    AND withdrawn IS NOT TRUE
