WITH lines AS (
    SELECT 'bio_csv_lines' AS table_name, * FROM bio_csv_lines
    UNION ALL
    SELECT 'result_csv_lines', * FROM result_csv_lines
), records AS (
    SELECT table_name, line_id,
           line_id = min(line_id) OVER (PARTITION BY table_name, line_text) AS is_new
    FROM csv_records
)
SELECT table_name, file_name, landed_on,
       count(*) AS lines, count(is_new) AS records, count(*) FILTER (is_new) AS new_records
FROM lines LEFT JOIN records USING (table_name, line_id)
GROUP BY table_name, file_name, landed_on
