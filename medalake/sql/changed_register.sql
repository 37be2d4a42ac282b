-- The register after each athlete's latest change.
SELECT athlete_id, sex, height, weight, country_noc, change_id
FROM latest_changes
WHERE change_type <> 'delete'
UNION ALL
SELECT athlete_id, sex, height, weight, country_noc, NULL
FROM athlete_bio ANTI JOIN latest_changes USING (athlete_id)
