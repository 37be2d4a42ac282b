-- The typed rows of the athlete export.
SELECT landed_on,
       TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS athlete_id,
       f[2] AS full_name, f[3] AS sex, f[4] AS born,
       TRY_CAST(f[5] AS DOUBLE) AS height,
       f[6] AS weight, f[7] AS country_noc, f[8] AS description
FROM csv_records
WHERE table_name = 'bio_csv_lines'
