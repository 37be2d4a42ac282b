WITH sides AS (
    SELECT *, EXISTS (
        SELECT 1 FROM silver_results r
        WHERE r.athlete_id = o.athlete_id AND r.sport IS NOT DISTINCT FROM o.sport
          AND medal IN ('gold', 'silver', 'bronze')
    ) AS won
    FROM observations o
)
SELECT sport, sex, measure,
       count(*) FILTER (won) AS medalists,
       count(*) FILTER (NOT won) AS "others",
       avg(value) FILTER (won) AS medalist_mean,
       avg(value) FILTER (NOT won) AS other_mean,
       sqrt(var_samp(value) FILTER (won) / medalists + var_samp(value) FILTER (NOT won) / "others")
           AS std_error
FROM sides
GROUP BY sport, sex, measure
