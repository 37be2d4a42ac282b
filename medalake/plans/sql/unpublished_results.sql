WITH stored AS (
    SELECT r AS result, count(*) AS table_rows FROM athlete_event_results r GROUP BY result
), sent AS (
    SELECT struct_pack(result_id, athlete_id, sport, medal, country_noc, edition_year,
                       event_name, entry_name, pos, is_team) AS result,
           count(*) AS copies
    FROM decoded_results
    WHERE has_payload
    GROUP BY result
)
SELECT unnest(result), table_rows, coalesce(copies, 0) AS messages
FROM stored LEFT JOIN sent USING (result)
WHERE table_rows > messages
