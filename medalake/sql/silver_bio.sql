-- The register with its text normalized and its repeats dropped.
SELECT DISTINCT athlete_id, trim(lower(COLUMNS(* EXCLUDE athlete_id)), ' ')
FROM athlete_bio
