WITH erased AS (
    SELECT DISTINCT athlete_id FROM athlete_bio_changes
    WHERE change_type = 'delete' AND athlete_id <> 1
), owners AS (
    SELECT 'bronze_bio' AS table_name, athlete_id FROM athlete_bio
    UNION ALL SELECT 'bronze_results', athlete_id FROM athlete_event_results
    UNION ALL SELECT 'silver_bio', athlete_id FROM silver_bio
    UNION ALL SELECT 'silver_results', athlete_id FROM silver_results
    UNION ALL SELECT 'changes', athlete_id FROM athlete_bio_changes
    UNION ALL
    SELECT 'archive',
           TRY_CAST(regexp_extract(decode(msg_value), '(?i)athlete_id["\\: ]*(\d+)', 1) AS BIGINT)
    FROM result_messages
), removals AS (
    SELECT table_name, athlete_id, count(owners.athlete_id) AS removed
    FROM erased
    CROSS JOIN unnest(['bronze_bio', 'bronze_results', 'silver_bio', 'silver_results', 'changes',
                       'archive']) names(table_name)
    LEFT JOIN owners USING (table_name, athlete_id)
    GROUP BY table_name, athlete_id
), remains AS (
    SELECT table_name, count(*) AS rows_left
    FROM owners ANTI JOIN erased USING (athlete_id)
    GROUP BY table_name
)
SELECT table_name, athlete_id, removed, coalesce(rows_left, 0) AS rows_left
FROM removals LEFT JOIN remains USING (table_name)
