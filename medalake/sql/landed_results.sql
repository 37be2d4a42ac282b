-- The typed rows of the results export.
SELECT landed_on,
       TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS result_id,
       TRY_CAST(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS athlete_id,
       f[3] AS sport, f[4] AS medal, f[5] AS country_noc,
       TRY_CAST(regexp_extract(f[6], '^[+-]?\d+$') AS INTEGER) AS edition_year,
       f[7] AS event_name, f[8] AS entry_name, f[9] AS pos,
       CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_team
FROM csv_records
WHERE table_name = 'result_csv_lines'
