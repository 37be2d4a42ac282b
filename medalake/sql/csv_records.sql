-- The record lines of both exports, with the list f of their unquoted fields.
SELECT *,
       [nullif(if(field LIKE '"%"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)] AS f
FROM (
    SELECT 'bio_csv_lines' AS table_name, * FROM bio_csv_lines
    WHERE line_text <> 'athlete_id,full_name,sex,born,height,weight,country_noc,description'
    UNION ALL
    SELECT 'result_csv_lines', * FROM result_csv_lines
    WHERE line_text <> 'result_id,athlete_id,sport,medal,country_noc,'
                       || 'edition_year,event_name,entry_name,pos,is_team'
)
WHERE regexp_matches(line_text, '\S')
