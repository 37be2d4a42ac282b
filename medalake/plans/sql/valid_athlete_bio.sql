SELECT * FROM athlete_bio
WHERE TRY_CAST(height AS DOUBLE) IS NOT NULL AND TRY_CAST(weight AS DOUBLE) IS NOT NULL
