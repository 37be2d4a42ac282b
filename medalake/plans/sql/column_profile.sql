WITH cells AS (
    SELECT 'athlete_bio' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM athlete_bio)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'athlete_event_results', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM athlete_event_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells
), all_columns AS (
    SELECT 'athlete_bio' AS table_name, column_name FROM (DESCRIBE athlete_bio)
    UNION ALL
    SELECT 'athlete_event_results', column_name FROM (DESCRIBE athlete_event_results)
)
SELECT table_name, column_name,
       count(copies) AS row_count,
       count(copies) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value,
       coalesce(max(copies), 0) AS top_count
FROM all_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
