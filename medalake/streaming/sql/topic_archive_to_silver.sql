SELECT DISTINCT result_id, athlete_id,
       trim(lower(COLUMNS(['sport', 'medal', 'country_noc'])), ' '),
       edition_year,
       trim(lower(COLUMNS(['event_name', 'entry_name', 'pos'])), ' '),
       is_team
FROM decoded_results
WHERE has_payload
