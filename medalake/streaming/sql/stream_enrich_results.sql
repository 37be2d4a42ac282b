SELECT partition_no, msg_offset, athlete_id, sport, medal, sex, country_noc, height, weight
FROM stripped_results JOIN valid_bio USING (athlete_id)
