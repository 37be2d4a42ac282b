-- Every athlete hands the smallest id they know of to their teams, until nothing changes.
WITH RECURSIVE members AS (
    SELECT DISTINCT athlete_id, result_id, trim(lower(country_noc), ' ') AS country
    FROM athlete_event_results
    WHERE is_team AND result_id IS NOT NULL AND athlete_id IS NOT NULL AND country_noc IS NOT NULL
), smallest(athlete_id, group_id) USING KEY (athlete_id) AS (
    SELECT DISTINCT athlete_id, athlete_id FROM members
    UNION ALL
    SELECT athlete_id, min(offered)
    FROM (SELECT result_id, country, min(group_id) AS offered
          FROM smallest JOIN members USING (athlete_id)
          GROUP BY result_id, country)
    JOIN members USING (result_id, country)
    JOIN recurring.smallest known USING (athlete_id)
    WHERE offered < known.group_id
    GROUP BY athlete_id
)
SELECT athlete_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM members m WHERE m.athlete_id = s.athlete_id) AS teams
FROM smallest s
