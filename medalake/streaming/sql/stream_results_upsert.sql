SELECT result_id, athlete_id, trim(lower(m.entry_name), ' ') AS entry_name, medal, pos, event_time
FROM decoded_results m
WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY result_id, athlete_id, trim(lower(m.entry_name), ' ')
                           ORDER BY event_time DESC, partition_no DESC, msg_offset DESC) = 1
