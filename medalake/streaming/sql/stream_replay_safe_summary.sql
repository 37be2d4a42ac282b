WITH results AS (
    SELECT DISTINCT result_id, athlete_id, edition_year, is_team,
           trim(lower(COLUMNS(['sport', 'medal', 'country_noc'])), ' '),
           trim(lower(COLUMNS(['event_name', 'entry_name', 'pos'])), ' ')
    FROM decoded_results
), pairs AS (
    SELECT sport, medal, sex, r.country_noc, TRY_CAST(height AS DOUBLE) AS height,
           TRY_CAST(weight AS DOUBLE) AS weight
    FROM results r JOIN silver_bio USING (athlete_id)
)
SELECT sport, medal, sex, country_noc,
       count(*) AS pairs,
       avg(height) FILTER (isfinite(height)) AS avg_height,
       avg(weight) FILTER (isfinite(weight)) AS avg_weight
FROM pairs
GROUP BY sport, medal, sex, country_noc
