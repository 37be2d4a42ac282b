SELECT result_id, athlete_id, sport, medal, country_noc, edition_year, event_name, entry_name, pos,
       is_team
FROM silver_results
