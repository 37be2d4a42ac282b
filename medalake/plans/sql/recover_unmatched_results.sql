WITH unidentified AS (
    SELECT entry_name, country_noc, count(*) AS results
    FROM silver_results r
    WHERE athlete_id = 1
       OR NOT EXISTS (SELECT 1 FROM silver_bio b WHERE b.athlete_id = r.athlete_id)
    GROUP BY entry_name, country_noc
)
SELECT entry_name, u.country_noc, results,
       count(DISTINCT b.athlete_id) AS candidates,
       if(candidates = 1, min(b.athlete_id), NULL) AS athlete_id
FROM unidentified u
LEFT JOIN silver_bio b
    ON nullif(full_name, '') = entry_name AND nullif(b.country_noc, '') = u.country_noc
        AND b.athlete_id <> 1
GROUP BY entry_name, u.country_noc, results
