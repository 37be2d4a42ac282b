WITH tallies AS (
    SELECT sport, athlete_id,
           count(*) FILTER (medal = 'gold') AS gold,
           count(*) FILTER (medal = 'silver') AS silver,
           count(*) FILTER (medal = 'bronze') AS bronze
    FROM silver_results
    WHERE medal IN ('gold', 'silver', 'bronze') AND sport IS NOT NULL AND athlete_id IS NOT NULL
    GROUP BY sport, athlete_id
)
SELECT sport,
       row_number() OVER (PARTITION BY sport
                          ORDER BY gold DESC, silver DESC, bronze DESC, athlete_id)::INT AS place,
       athlete_id,
       (SELECT min(full_name) FROM silver_bio b WHERE b.athlete_id = t.athlete_id) AS full_name,
       gold, silver, bronze
FROM tallies t
QUALIFY place <= 10
