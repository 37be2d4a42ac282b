-- The register rows with two numeric measures, as numbers.
SELECT athlete_id, sex, country_noc, TRY_CAST(height AS DOUBLE) AS height,
       TRY_CAST(weight AS DOUBLE) AS weight
FROM athlete_bio b
WHERE TRY_CAST(b.height AS DOUBLE) IS NOT NULL AND TRY_CAST(b.weight AS DOUBLE) IS NOT NULL
