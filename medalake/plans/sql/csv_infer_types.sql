WITH headers(table_name, names) AS (
    VALUES ('bio_csv_lines', ['athlete_id', 'full_name', 'sex', 'born', 'height', 'weight',
                              'country_noc', 'description']),
           ('result_csv_lines', ['result_id', 'athlete_id', 'sport', 'medal', 'country_noc',
                                 'edition_year', 'event_name', 'entry_name', 'pos', 'is_team'])
), header_columns AS (
    SELECT table_name, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INTEGER AS column_no
    FROM headers
), fields AS (
    SELECT table_name, column_name, column_no, f[column_no] AS field
    FROM header_columns LEFT JOIN csv_records USING (table_name)
)
SELECT table_name, column_name, column_no,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS BIGINT)) THEN 'integer'
           WHEN count(TRY_CAST(field AS DOUBLE)) THEN 'double'
           WHEN count_if(lower(field) IN ('true', 'false')) THEN 'boolean'
           WHEN count(TRY_CAST(regexp_extract(field, '^\d{4}-\d\d-\d\d$') AS DATE)) THEN 'date'
           ELSE 'string'
       END AS inferred_type
FROM fields
GROUP BY table_name, column_name, column_no
