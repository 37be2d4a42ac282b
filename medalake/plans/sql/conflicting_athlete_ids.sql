WITH differences AS (
    SELECT athlete_id, name, count(*) AS versions
    FROM silver_bio UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE athlete_id)))
    WHERE athlete_id IS NOT NULL
    GROUP BY athlete_id, name
    HAVING count(DISTINCT [value]) > 1
)
SELECT athlete_id, versions,
       string_agg(name, ',' ORDER BY list_position(
           ['full_name', 'sex', 'born', 'height', 'weight', 'country_noc', 'description'], name
       )) AS differing_columns,
       (SELECT count(*) FROM silver_results r WHERE r.athlete_id = d.athlete_id) AS results
FROM differences d
GROUP BY athlete_id, versions
