SELECT seq,
       (flag_manual IS TRUE)::INT + (door_flag IS TRUE)::INT + (was_flagged IS TRUE)::INT
         AS n_flags,
       concat_ws(',', CASE WHEN flag_manual THEN 'flag_manual' END,
                      CASE WHEN door_flag THEN 'door_flag' END,
                      CASE WHEN was_flagged THEN 'was_flagged' END) AS raised
FROM rig_readings
