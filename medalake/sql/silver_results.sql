-- The results with their text normalized and their repeats dropped.
SELECT DISTINCT result_id, athlete_id, edition_year, is_team,
       trim(lower(COLUMNS(['sport', 'medal', 'country_noc'])), ' '),
       trim(lower(COLUMNS(['event_name', 'entry_name', 'pos'])), ' ')
FROM athlete_event_results
