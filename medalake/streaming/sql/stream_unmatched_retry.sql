SELECT partition_no, msg_offset, m.athlete_id, change_id, sex, height, weight, c.country_noc
FROM decoded_results m
ANTI JOIN athlete_bio USING (athlete_id)
LEFT JOIN athlete_bio_changes c
    ON c.athlete_id = m.athlete_id AND change_type = 'insert'
    AND abs(epoch_us(changed_at) - epoch_us(broker_ts)) <= epoch_us(INTERVAL 72 HOURS)
WHERE m.athlete_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset ORDER BY changed_at, change_id) = 1
