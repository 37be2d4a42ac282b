SELECT athlete_id, height, weight, height_cm, weight_kg FROM repaired_bio
