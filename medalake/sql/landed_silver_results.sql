-- The distinct cleaned rows of the results export, each with the day it first landed.
SELECT min(landed_on) AS landed_on, result_id, athlete_id,
       trim(lower(COLUMNS(['sport', 'medal', 'country_noc'])), ' '),
       edition_year,
       trim(lower(COLUMNS(['event_name', 'entry_name', 'pos'])), ' '),
       is_team
FROM landed_results
GROUP BY ALL
