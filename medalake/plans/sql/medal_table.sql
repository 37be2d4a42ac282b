WITH medals AS (
    SELECT DISTINCT edition_year, country_noc, result_id, medal FROM silver_results WHERE is_team
    UNION ALL
    SELECT edition_year, country_noc, result_id, medal FROM silver_results WHERE is_team IS NOT TRUE
)
SELECT edition_year, country_noc,
       count(*) FILTER (medal = 'gold') AS gold,
       count(*) FILTER (medal = 'silver') AS silver,
       count(*) FILTER (medal = 'bronze') AS bronze,
       rank() OVER (PARTITION BY edition_year ORDER BY gold DESC, silver DESC, bronze DESC)::INTEGER
           AS medal_rank
FROM medals
WHERE medal IN ('gold', 'silver', 'bronze') AND edition_year IS NOT NULL AND country_noc IS NOT NULL
GROUP BY edition_year, country_noc
