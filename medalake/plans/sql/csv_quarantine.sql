WITH records AS (
    SELECT *, table_name = 'bio_csv_lines' AS is_bio, if(is_bio, 8, 10) AS width,
           if(is_bio, f[1:1], f[1:2]) AS ids
    FROM csv_records
)
SELECT table_name, line_id, file_name, line_text,
       CASE
           WHEN NOT regexp_full_match(',' || line_text, '(,("([^"\\]|\\.)*"|([^",]|\\")*))+')
               THEN 'bad_quoting'
           WHEN len(f) < width THEN 'too_few_fields'
           WHEN len(f) > width THEN 'too_many_fields'
           WHEN list_count(ids) > list_count([TRY_CAST(regexp_extract(id, '^[+-]?\d+$') AS BIGINT)
                                              FOR id IN ids])
             OR is_bio AND f[5] IS NOT NULL AND TRY_CAST(f[5] AS DOUBLE) IS NULL
             OR NOT is_bio AND f[6] IS NOT NULL
                 AND TRY_CAST(regexp_extract(f[6], '^[+-]?\d+$') AS INTEGER) IS NULL
             OR NOT is_bio AND lower(f[10]) NOT IN ('true', 'false') THEN 'bad_type'
           WHEN list_count(ids) < len(ids) THEN 'missing_id'
       END AS reason
FROM records
WHERE reason IS NOT NULL
