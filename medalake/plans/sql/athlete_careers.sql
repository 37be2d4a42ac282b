WITH main_sports AS (
    SELECT athlete_id, sport AS main_sport
    FROM silver_results
    WHERE sport IS NOT NULL
    GROUP BY athlete_id, sport
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY count(*) DESC, sport) = 1
), editions AS (
    -- The years of one run all have the same origin.
    SELECT DISTINCT athlete_id, edition_year,
           edition_year - 4 * dense_rank()
               OVER (PARTITION BY athlete_id, edition_year & 3 ORDER BY edition_year) AS origin
    FROM silver_results
    WHERE edition_year IS NOT NULL
), runs AS (
    SELECT DISTINCT athlete_id, max(count(*)) OVER (PARTITION BY athlete_id) AS longest
    FROM editions
    GROUP BY athlete_id, origin
)
SELECT athlete_id,
       count(*) AS results,
       count(*) FILTER (medal IN ('gold', 'silver', 'bronze')) AS medals,
       count(DISTINCT edition_year) AS editions,
       count(DISTINCT country_noc) AS countries,
       min(edition_year) AS first_year,
       max(edition_year) AS last_year,
       main_sport,
       coalesce(longest, 0)::INTEGER AS longest_run
FROM silver_results LEFT JOIN main_sports USING (athlete_id) LEFT JOIN runs USING (athlete_id)
WHERE athlete_id IS NOT NULL
GROUP BY athlete_id, main_sport, longest
