SELECT r.*, full_name, sex, born, height, weight, b.country_noc AS bio_country_noc
FROM athlete_event_results r JOIN athlete_bio b USING (athlete_id)
